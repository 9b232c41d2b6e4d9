"""Many imports in one pass, with the tables that one import after another would leave.

An import inserts what earlier ones have not stored, so a document's row comes
from the first import that has its key, and later imports only update it. Which
import that is follows from the smallest import number of each key: no import
has to wait for the tables of the one before it, and the number of Spark jobs
doesn't grow with the number of imports.

A step fails when it has to write or compare a cell that can't be converted. Its
rows then aren't stored, and a later import may insert them. So the failed steps
are found first: those that fail with all others succeeding also fail with some
of them failing, as that only leaves more rows to insert. They are left out, and
the rest is looked at again until no step fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import convert, convertible, norm_text, qcol, text_key, text_length
from freightdesk.operators.ids import assign_ids, max_id
from freightdesk.operators.merge import (
    cell,
    drop_zero_amounts,
    key_digest,
    key_names,
    new_cost_lines,
    new_rows,
    stored_keys,
    unpivot_costs,
)
from freightdesk.operators.versions import exclude_status, latest_version
from freightdesk.plans.history import with_all_columns
from freightdesk.presets import Kind
from freightdesk.session import materialize
from freightdesk.sources.tables import write_table
from freightdesk.spec import FieldRule, LoadSpec, TableSpec

IMPORT = "import_no"
PROBLEM = "__problem"


# -- cells that may not convert ---------------------------------------------------

def value(c: Column, f: T.StructField, spec: LoadSpec) -> Column:
    """A cell converted to a column's type, NULL where that can't be done."""
    return F.when(convertible(c, f.dataType, spec.date_pattern),
                  convert(c, f.dataType, text_length(f), spec.date_pattern))


def problem(cells: Sequence[tuple[Column, T.StructField]], spec: LoadSpec) -> Column:
    """What keeps the first bad cell from being converted, or NULL."""
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(~convertible(c, f.dataType, spec.date_pattern),
               F.concat(F.lit("cannot convert '"), c, F.lit(f"' to {f.dataType.simpleString()}")))
        for c, f in cells if not isinstance(f.dataType, T.StringType)])


def mapped(rules: Sequence[FieldRule], table: TableSpec) -> list[tuple[Column, T.StructField]]:
    return [(cell(r), table.field(r.dst_field)) for r in rules]


def key_value(rule: FieldRule, spec: LoadSpec) -> Column:
    """Comparison form of a key cell, NULL where it can't be converted."""
    f = spec.header.field(rule.dst_field)
    return text_key(cell(rule), spec.case_sensitive) if isinstance(f.dataType, T.StringType) else value(cell(rule), f, spec)


# -- imports that fail or store ---------------------------------------------------

Failed = dict[int, str]


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that shuffles both sides.

    Spark sends a side that it takes for small through the driver. A replay has
    dozens of joins, and Spark judges written rows by their size on disk.
    """
    return rows.hint("merge")


def without(rows: DataFrame, failed: Failed) -> DataFrame:
    return rows.where(~F.col(IMPORT).isin(list(failed))) if failed else rows


def problems(rows: DataFrame) -> Failed:
    """The imports that have a bad cell among ``rows``, with one of their problems."""
    return dict(map(tuple, rows.where(F.col(PROBLEM).isNotNull()).groupBy(IMPORT).agg(F.min(PROBLEM)).collect()))


def not_stored_before(rows: DataFrame, keys: Sequence[str], stores: Column) -> DataFrame:
    """Rows up to the first import in which a row with their key ``stores`` it; a NULL part never matches."""
    whole = stores
    for k in keys:
        whole = whole & qcol(k).isNotNull()
    first = rows.where(whole).groupBy(*keys).agg(F.min(IMPORT).alias("__first"))
    first = first.withColumn("__digest", F.xxhash64(*[qcol(k) for k in keys]))
    return rows.withColumn("__digest", key_digest(rows, keys)).join(shuffled(first), [*keys, "__digest"], "left").where(
        F.col("__first").isNull() | (F.col(IMPORT) <= F.col("__first"))).select(*[qcol(c) for c in rows.columns])


def settled(rows: DataFrame, keys: Sequence[str], stores: Column, failed: Failed) -> DataFrame:
    """The rows that all imports insert, written; imports that fail are added to ``failed``."""
    while True:
        fresh = materialize(not_stored_before(without(rows, failed), keys, stores))
        found = problems(fresh)
        if not found:
            return fresh
        failed |= found


# -- the replay -------------------------------------------------------------------

def replay(kind: Kind, spec: LoadSpec, staged: DataFrame, imports: DataFrame, header: DataFrame,
           child: DataFrame | None, run: str) -> DataFrame:
    """Load ``staged`` as the imports that its ``import_no`` numbers, and write all changes under ``run``.

    ``imports(import_no)`` lists all of them, those without rows too. The
    changes are numbered by import, so ``history.tables_after`` gives the tables
    after any import. Returns one row for each import and step: import_no,
    step_no, table_name, operation, rows_affected and error.
    """
    spec.check()
    keys, idc = spec.key_rules, spec.header.id_column
    kn = key_names(len(keys))
    typed = mapped(spec.version_rules, spec.header) if spec.order == "typed" else []
    rows = materialize(staged.select(
        IMPORT, *[qcol(f) for f in spec.source_fields()], *[key_value(r, spec).alias(k) for r, k in zip(keys, kn)],
        problem(mapped(keys, spec.header), spec).alias(PROBLEM), problem(typed, spec).alias("__unread")))
    versions = [value(c, f, spec) for c, f in typed] or [cell(r) for r in spec.version_rules]
    unread = problems(rows.select(IMPORT, F.col("__unread").alias(PROBLEM))) if typed else {}
    groups = [F.col(IMPORT), *[norm_text(cell(r), spec.case_sensitive) for r in spec.group_rules]]
    latest = latest_version(shuffled(rows), groups, versions)
    if spec.status_field and spec.excluded_status:
        latest = exclude_status(latest, spec.status_field, spec.excluded_status, spec.case_sensitive)
    latest = materialize(latest)

    failed: list[Failed] = [dict(unread), problems(rows) | unread, problems(latest) | unread]
    inserted = _inserted_headers(latest, header, spec, kn, failed[0])
    inserted = assign_ids(inserted.orderBy(IMPORT, *[r.dst_field for r in keys]), max_id(header, idc), idc)
    _write_inserted(inserted, header, f"{run}/{kind.header}")
    parents = stored_keys(header, keys, spec.header, spec, [qcol(idc).alias("__parent"), F.lit(0).alias("__since")]).unionByName(
        stored_keys(inserted, keys, spec.header, spec, [qcol(idc).alias("__parent"), F.col(IMPORT).alias("__since")]))
    parents = shuffled(parents)
    counts = [inserted]

    if spec.update_rules:
        matched = materialize(_matches(rows, parents, spec, kn, versions))
        failed[1] |= problems(matched)
        matched = without(matched, failed[1])
        write_table(matched.select(F.col("__parent").alias(idc), *[r.dst_field for r in spec.update_rules],
                                   F.col(IMPORT).alias("load")), f"{run}/{kind.header}/updated")
        counts.append(matched)
    else:
        failed[1] = {}
        counts.append(inserted.limit(0))

    if spec.child is not None and child is not None:
        cid = spec.child.id_column
        under = latest.join(parents, kn).where(F.col("__since") <= F.col(IMPORT))
        make = _inserted_cost_lines if spec.fee_rules else _inserted_children
        children = make(under, child, spec, failed[2])
        children = assign_ids(children.orderBy(IMPORT, spec.parent_id), max_id(child, cid), cid)
        _write_inserted(children, child, f"{run}/{kind.child}")
        counts.append(children)
    return _outcomes(kind, imports, counts, failed, f"{run}/steps")


def _inserted_headers(latest: DataFrame, header: DataFrame, spec: LoadSpec, kn: list[str], failed: Failed) -> DataFrame:
    rules = spec.header_rules
    new = new_rows(latest, shuffled(stored_keys(header, spec.key_rules, spec.header, spec)), kn)
    cells = mapped(rules, spec.header)
    new = new.select(IMPORT, *kn, problem(cells, spec).alias(PROBLEM),
                     *[value(c, f, spec).alias(f.name) for c, f in cells])
    fresh = settled(materialize(new.distinct() if spec.dedupe else new), kn, F.lit(True), failed)
    fresh = fresh.select(IMPORT, *[qcol(r.dst_field) for r in rules])
    return fresh.distinct() if spec.dedupe else fresh


def _matches(rows: DataFrame, parents: DataFrame, spec: LoadSpec, kn: list[str], versions: list[Column]) -> DataFrame:
    """Each stored row that an import updates, with its new values."""
    cells = mapped(spec.update_rules, spec.header)
    parts = [v.alias(f"v{i}") for i, v in enumerate(versions)] + [c.alias(f"u{i}") for i, (c, _) in enumerate(cells)]
    whole = F.lit(True)
    for k in kn:
        whole = whole & F.col(k).isNotNull()
    best = rows.where(whole).groupBy(IMPORT, *kn).agg(F.max(F.struct(*parts)).alias("best"))
    cells = [(F.col(f"best.u{i}"), f) for i, (_, f) in enumerate(cells)]
    return best.join(parents, kn).where(F.col("__since") <= F.col(IMPORT)).select(
        IMPORT, "__parent", problem(cells, spec).alias(PROBLEM), *[value(c, f, spec).alias(f.name) for c, f in cells])


def _inserted_children(under: DataFrame, child: DataFrame, spec: LoadSpec, failed: Failed) -> DataFrame:
    cells = mapped(spec.child_rules, spec.child)
    keys = [spec.parent_id, *[r.dst_field for r in spec.child_key_rules]]
    rows = under.select(IMPORT, F.col("__parent").alias(spec.parent_id), problem(cells, spec).alias(PROBLEM),
                        *[value(c, f, spec).alias(f.name) for c, f in cells])
    fresh = settled(materialize(new_rows(rows, shuffled(child), keys)), keys, F.lit(True), failed)
    return fresh.drop(PROBLEM)


def _inserted_cost_lines(under: DataFrame, lines: DataFrame, spec: LoadSpec, failed: Failed) -> DataFrame:
    """Fee lines; only one with an amount keeps later ones of its kind out."""
    fees, pid = spec.fee_rules, spec.parent_id
    amount = spec.child.field(fees[0].dst_field)
    rows = under.select(IMPORT, F.col("__parent").alias(pid), *[cell(r).alias(f"__fee{i}") for i, r in enumerate(fees)])
    rows = unpivot_costs(rows, [IMPORT, pid], [(f"__fee{i}", r.cost_id) for i, r in enumerate(fees)])
    rows = new_cost_lines(drop_zero_amounts(rows, "fee_text", spec.fee_mode), shuffled(lines), pid, "cost_id", amount.name)
    text = F.col("fee_text")
    rows = rows.select(IMPORT, pid, "cost_id", problem([(text, amount)], spec).alias(PROBLEM),
                       value(text, amount, spec).alias(amount.name))
    return settled(materialize(rows), [pid, "cost_id"], qcol(amount.name).isNotNull(), failed).drop(PROBLEM)


def _write_inserted(rows: DataFrame, target: DataFrame, folder: str) -> None:
    write_table(with_all_columns(rows, target, F.col(IMPORT).alias("load")), f"{folder}/inserted")


def _outcomes(kind: Kind, imports: DataFrame, counts: list[DataFrame], failed: list[Failed], path: str) -> DataFrame:
    """Rows affected and error of each import's steps, written to ``path``."""
    spark = imports.sparkSession
    names = [(kind.header, "I"), (kind.header, "U"), (kind.child, "I")]
    errors = spark.createDataFrame([(step, number, text) for step, found in enumerate(failed, 1) for number, text in found.items()],
                                   f"step_no int, {IMPORT} int, error string")
    steps = F.array(*[F.struct(F.lit(n).alias("step_no"), F.lit(table).alias("table_name"), F.lit(op).alias("operation"))
                      for n, (table, op) in enumerate(names[:len(counts)], 1)])
    done = None
    for n, rows in enumerate(counts, 1):
        found = rows.groupBy(IMPORT).agg(F.count("*").alias("rows")).withColumn("step_no", F.lit(n))
        done = found if done is None else done.unionByName(found)
    out = imports.select(IMPORT, F.inline(steps)).join(done, [IMPORT, "step_no"], "left").join(
        errors, [IMPORT, "step_no"], "left").select(
        IMPORT, "step_no", "table_name", "operation", F.coalesce("rows", F.lit(0)).alias("rows_affected"), "error")
    out.write.parquet(path)
    return spark.read.parquet(path)
