"""Table maintenance: insert new documents, update matches, add children.

Each operator takes the staged batch (all text), the target tables and a
``LoadSpec``; it returns DataFrames and never mutates a table in place.
Key comparisons use converted keys: a text key part compares as
``lower(rtrim(x))`` with blank as NULL, any other part is the converted
value.  A NULL part never matches (plain equality, never ``eqNullSafe``).

Only key and version columns are converted before the joins; every other
column is converted after the rows that will be written are known, so a bad
value in a row that is not written cannot fail the step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import convert, norm_text, qcol, text_key, text_length, to_float
from freightdesk.operators.ids import assign_ids, max_id
from freightdesk.operators.versions import exclude_status, latest_version
from freightdesk.spec import FieldRule, LoadSpec, TableSpec


# -- key and value expressions ----------------------------------------------

def cell(rule: FieldRule) -> Column:
    """The staged cell a rule reads."""
    return qcol(rule.src_field)


def distinct_cells(rules: Sequence[FieldRule]) -> list[Column]:
    """The staged cells that ``rules`` read, each once."""
    return [qcol(f) for f in dict.fromkeys(r.src_field for r in rules)]


def converted(rule: FieldRule, table: TableSpec, spec: LoadSpec) -> Column:
    """A rule's staged cell converted to its target column's type."""
    f = table.field(rule.dst_field)
    return convert(cell(rule), f.dataType, text_length(f), spec.date_pattern)


def staged_key(rule: FieldRule, table: TableSpec, spec: LoadSpec) -> Column:
    """Comparison form of a key cell of the staged batch."""
    f = table.field(rule.dst_field)
    if isinstance(f.dataType, T.StringType):
        return text_key(cell(rule), spec.case_sensitive)
    return convert(cell(rule), f.dataType, text_length(f), spec.date_pattern)


def stored_key(rule: FieldRule, table: TableSpec, spec: LoadSpec) -> Column:
    """Comparison form of a key column of a stored table."""
    f = table.field(rule.dst_field)
    c = qcol(rule.dst_field)
    if isinstance(f.dataType, T.StringType):
        return F.when(F.trim(c) != "", norm_text(c, spec.case_sensitive))
    return c


def key_names(n: int, prefix: str = "__key") -> list[str]:
    return [f"{prefix}{i}" for i in range(n)]


def with_staged_keys(df: DataFrame, rules: Sequence[FieldRule], table: TableSpec,
                     spec: LoadSpec, prefix: str = "__key") -> DataFrame:
    names = key_names(len(rules), prefix)
    return df.select("*", *[staged_key(r, table, spec).alias(n) for r, n in zip(rules, names)])


def stored_keys(target: DataFrame, rules: Sequence[FieldRule], table: TableSpec,
                spec: LoadSpec, extra: Sequence[Column] = (), prefix: str = "__key") -> DataFrame:
    """Key columns of a stored table, rows with a NULL key part left out."""
    names = key_names(len(rules), prefix)
    out = target.select(*extra, *[stored_key(r, table, spec).alias(n) for r, n in zip(rules, names)])
    return out.filter(_all_not_null(names))


def _all_not_null(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & qcol(n).isNotNull()
    return cond


def version_group(spec: LoadSpec) -> list[Column]:
    """Version-group columns: the text compared without trailing spaces or case."""
    return [norm_text(cell(r), spec.case_sensitive) for r in spec.group_rules]


def version_values(spec: LoadSpec, order: str | None = None) -> list[Column]:
    """Version columns, as staged text or converted to the target type."""
    order = order or spec.order
    if order == "text":
        return [cell(r) for r in spec.version_rules]
    if order == "typed":
        return [converted(r, spec.header, spec) for r in spec.version_rules]
    raise ValueError(f"unknown version order {order!r}")


def latest_rows(staged: DataFrame, spec: LoadSpec, order: str | None = None,
                status: bool = False) -> DataFrame:
    """Rows carrying their document's latest version, optionally unspoiled only.

    The status filter runs after the version pick: a document whose latest
    version is spoiled keeps no row, with no fallback to an older version.
    """
    if spec.version_rules:
        rows = latest_version(staged, version_group(spec), version_values(spec, order))
    else:
        rows = staged
    if status and spec.status_field and spec.excluded_status:
        rows = exclude_status(rows, spec.status_field, spec.excluded_status, spec.case_sensitive)
    return rows


def conform(df: DataFrame, spec: LoadSpec, table: TableSpec | None = None) -> DataFrame:
    """Select, rename and convert staged columns as the mapping directs.

    One output column per rule of ``table`` (the header table by default),
    named by the rule's target column and converted to its type; one output
    row per input row.
    """
    table = table or spec.header
    rules = spec.header_rules if table is spec.header else [
        r for r in spec.rules if r.dst_table == table.name]
    return df.select(*[converted(r, table, spec).alias(r.dst_field) for r in rules])


# -- joins ------------------------------------------------------------------

def key_digest(df: DataFrame, keys: Sequence[str]) -> Column:
    """A hash of the key, or of the whole row where a key part is NULL.

    Joined on beside the key, it changes no match, and it spreads rows that
    can't match, which would otherwise all meet in the task of the NULL key.
    """
    return F.when(_all_not_null(keys), F.xxhash64(*[qcol(k) for k in keys])).otherwise(
        F.xxhash64(*[qcol(c) for c in df.columns]))


def new_rows(src: DataFrame, target_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target; a NULL part never matches."""
    stored = target_keys.select(*[qcol(k).cast(src.schema[k].dataType).alias(k) for k in keys])
    stored = stored.withColumn("__digest", F.xxhash64(*[qcol(k) for k in keys]))
    return src.withColumn("__digest", key_digest(src, keys)).join(
        stored, [*keys, "__digest"], "left_anti").select(*[qcol(c) for c in src.columns])


def match_rows(target: DataFrame, src: DataFrame, keys: Sequence[str],
               marker: str = "__matched") -> DataFrame:
    """Target rows left-joined to source rows on the key, with a match marker."""
    return target.join(src.withColumn(marker, F.lit(True)), list(keys), "left").withColumn(
        marker, F.coalesce(F.col(marker), F.lit(False)))


def attach_parent_id(src: DataFrame, parent_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to the parent's id by business key: orphans drop, duplicate parents multiply."""
    return src.join(parent_keys, list(keys), "inner")


def new_children(src: DataFrame, child_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows not yet stored under their parent; a NULL part never matches."""
    return new_rows(src, child_keys, keys)


def new_cost_lines(src: DataFrame, lines: DataFrame, parent_id: str,
                   cost_col: str = "cost_id", amount_col: str = "amount") -> DataFrame:
    """Fees with no stored line of a non-NULL amount for their (parent, cost id)."""
    stored = lines.filter(F.col(amount_col).isNotNull()).select(parent_id, cost_col)
    return src.join(stored, [parent_id, cost_col], "left_anti")


def drop_zero_amounts(df: DataFrame, column: str, mode: str = "text") -> DataFrame:
    """Drop zero fees.

    ``text`` drops NULL and cells that read ``0`` once trailing spaces go, so
    ``0,00`` and blanks pass; ``numeric`` drops every cell whose number is
    zero or missing.
    """
    c = qcol(column)
    if mode == "text":
        return df.filter(c.isNotNull() & (F.rtrim(c) != "0"))
    if mode == "numeric":
        v = to_float(c)
        return df.filter(v.isNotNull() & (v != 0))
    raise ValueError(f"unknown fee mode {mode!r}")


def unpivot_costs(df: DataFrame, ids: Sequence[str], fees: Sequence[tuple[str, int]],
                  cost_col: str = "cost_id", text_col: str = "fee_text") -> DataFrame:
    """One row per input row and fee column: ``ids``, cost id, raw fee text.

    ``fees`` pairs each fee column with its cost id.  A single ``stack``
    generator makes all rows in one pass.
    """
    if not fees:
        raise ValueError("no fee columns to unpivot")
    args = []
    for name, cost_id in fees:
        args += [F.lit(int(cost_id)).cast("int"), qcol(name).cast("string")]
    gen = F.stack(F.lit(len(fees)), *args).alias(cost_col, text_col)
    return df.select(*[qcol(i) for i in ids], gen)


def rows_with_ids(df: DataFrame, target: DataFrame, id_col: str, start: int | None = None) -> DataFrame:
    """Give ``df`` fresh ids above every id stored in ``target``."""
    first = max_id(target, id_col) if start is None else start
    return assign_ids(df, first, id_col)


# -- steps ------------------------------------------------------------------

def insert_candidates(staged: DataFrame, target: DataFrame, spec: LoadSpec,
                      latest: DataFrame | None = None) -> DataFrame:
    """Converted header rows that the insert step adds, without ids yet.

    Latest version, status filter after the pick, conversion, optional
    de-duplication of the converted header tuple, then an anti-join on the
    business key against the stored rows.
    """
    header = spec.header
    keys = spec.key_rules
    kn = key_names(len(keys))
    if latest is None:
        latest = latest_rows(staged, spec, status=True)
    # Only the cells that headers need go through the joins.
    keyed = with_staged_keys(latest.select(*distinct_cells(spec.header_rules)), keys, header, spec)
    out_cols = [r.dst_field for r in spec.header_rules]
    stored = stored_keys(target, keys, header, spec)
    fresh = new_rows(keyed, stored, kn)
    conv = [converted(r, header, spec).alias(r.dst_field) for r in spec.header_rules]
    if spec.dedupe:
        # Repeated raw header cells collapse first (map-side partial
        # aggregation, then a shuffle that spreads the survivors), so only
        # distinct raw tuples are converted; equal converted tuples from
        # different raw spellings collapse in the second, smaller distinct.
        raw = fresh.select(*[cell(r) for r in spec.header_rules]).distinct()
        return raw.select(*conv).distinct().select(*[qcol(c) for c in out_cols])
    return fresh.select(*conv)


def insert_new(staged: DataFrame, target: DataFrame, spec: LoadSpec,
               start: int | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Header rows to insert, each with a fresh surrogate id.

    ``latest`` may pass rows already picked by ``latest_rows(..., status=True)``.
    """
    return rows_with_ids(insert_candidates(staged, target, spec, latest), target,
                         spec.header.id_column, start)


def best_updates(staged: DataFrame, spec: LoadSpec, order: str | None = None) -> DataFrame:
    """Per staged business key, the raw update cells and versions of its best row.

    Every staged row counts, whatever its version or status.  The best row
    has the greatest version (NULL lowest), then the greatest raw update
    cells in rule order (NULL lowest).  It is found with ``max`` over a
    struct, an aggregate partially computed on the map side, so a hot key is
    reduced before the shuffle.
    """
    header = spec.header
    keys = spec.key_rules
    kn = key_names(len(keys))
    vers = version_values(spec, order)
    ups = spec.update_rules
    parts = [v.alias(f"v{i}") for i, v in enumerate(vers)] + [
        cell(r).alias(f"u{j}") for j, r in enumerate(ups)]
    keyed = with_staged_keys(staged, keys, header, spec).filter(_all_not_null(kn))
    best = keyed.groupBy(*kn).agg(F.max(F.struct(*parts)).alias("__best"))
    vals = [F.col("__best").getField(f"u{j}").alias(f"__cell{j}") for j in range(len(ups))]
    extra = [F.col("__best").getField(f"v{i}").alias(f"__version{i}") for i in range(len(vers))]
    return best.select(*kn, *vals, *extra)


def update_matches(staged: DataFrame, target: DataFrame, spec: LoadSpec,
                   keep: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """Target rows the update matches: id, ``keep`` columns, new update values.

    One row per matched target row (a stored duplicate key is matched twice).
    Cells are converted after the join, so a bad cell in a staged row that
    matches nothing does no harm.
    """
    header = spec.header
    keys = spec.key_rules
    kn = key_names(len(keys))
    best = best_updates(staged, spec, order)
    ups = [r.dst_field for r in spec.update_rules]
    idc = header.id_column
    keep = [c for c in keep if c not in ups and c != idc]
    tkeys = stored_keys(target, keys, header, spec,
                        extra=[qcol(idc)] + [qcol(c) for c in keep])
    joined = tkeys.join(best, kn, "inner")
    versions = [c for c in best.columns if c.startswith("__version")]
    fields = [header.field(c) for c in ups]
    new = [convert(F.col(f"__cell{j}"), f.dataType, text_length(f), spec.date_pattern).alias(f.name)
           for j, f in enumerate(fields)]
    return joined.select(qcol(idc), *[qcol(c) for c in keep], *new,
                         *[qcol(c) for c in versions])


def apply_updates(target: DataFrame, matches: DataFrame, id_col: str,
                  columns: Sequence[str]) -> DataFrame:
    """The target with ``columns`` of matched rows replaced (blank wrote NULL).

    Never ``coalesce``: a NULL new value overwrites the old one.
    """
    new = matches.select(qcol(id_col), *[qcol(c).alias(f"__new_{c}") for c in columns],
                         F.lit(True).alias("__hit"))
    joined = target.join(new, id_col, "left")
    out = []
    for f in target.schema.fields:
        if f.name in columns:
            out.append(F.when(F.col("__hit"), F.col(f"`__new_{f.name}`"))
                       .otherwise(qcol(f.name)).cast(f.dataType).alias(f.name))
        else:
            out.append(qcol(f.name))
    return joined.select(*out)


def child_candidates(staged: DataFrame, parent: DataFrame, child: DataFrame, spec: LoadSpec,
                     parent_cols: Sequence[str] = (),
                     latest: DataFrame | None = None) -> DataFrame:
    """Child rows to insert, converted, without ids.

    Latest rows find their parent's id by business key, then rows whose
    (parent id, child key) is already stored are dropped.  ``parent_cols``
    are carried along (prefixed ``__parent_``) for change logs.
    """
    header, ctable = spec.header, spec.child
    keys = spec.key_rules
    kn = key_names(len(keys))
    pid = spec.parent_id
    if latest is None:
        latest = latest_rows(staged, spec, status=True)
    # Only the cells that children need go through the joins.
    keyed = with_staged_keys(latest, keys, header, spec).select(*kn, *distinct_cells(spec.child_rules))
    pk = stored_keys(parent, keys, header, spec,
                     extra=[qcol(header.id_column).alias(pid)] +
                     [qcol(c).alias(f"__parent_{c}") for c in parent_cols])
    with_parent = attach_parent_id(keyed, pk, kn).drop(*kn)
    ck_rules = spec.child_key_rules
    ckn = [r.dst_field for r in ck_rules]
    with_ck = with_parent.select("*", *[converted(r, ctable, spec).alias(f"__ck_{r.dst_field}")
                                        for r in ck_rules])
    existing = child.select(qcol(pid), *[qcol(c).alias(f"__ck_{c}") for c in ckn])
    fresh = new_children(with_ck, existing, [pid] + [f"__ck_{c}" for c in ckn])
    cols = [qcol(pid)]
    for r in spec.child_rules:
        cols.append(converted(r, ctable, spec).alias(r.dst_field))
    cols += [qcol(f"__parent_{c}") for c in parent_cols]
    return fresh.select(*cols)


def insert_children(staged: DataFrame, parent: DataFrame, child: DataFrame, spec: LoadSpec,
                    start: int | None = None, parent_cols: Sequence[str] = (),
                    latest: DataFrame | None = None) -> DataFrame:
    """Child rows to insert with fresh ids."""
    return rows_with_ids(child_candidates(staged, parent, child, spec, parent_cols, latest),
                         child, spec.child.id_column, start)


def cost_line_candidates(staged: DataFrame, parent: DataFrame, lines: DataFrame, spec: LoadSpec,
                         parent_cols: Sequence[str] = (),
                         latest: DataFrame | None = None) -> DataFrame:
    """Fee lines to insert, without ids.

    Latest unspoiled rows join their parent by business key; the fee
    columns are unpivoted in one pass, zero fees dropped on their raw text,
    and fees already stored with a non-NULL amount are skipped.
    """
    header, ctable = spec.header, spec.child
    keys = spec.key_rules
    kn = key_names(len(keys))
    pid = spec.parent_id
    fees = spec.fee_rules
    if not fees:
        raise ValueError(f"{spec.source}: no fee rules")
    amount_col = fees[0].dst_field
    if latest is None:
        latest = latest_rows(staged, spec, status=True)
    keyed = with_staged_keys(latest, keys, header, spec).select(
        *kn, *[cell(r).alias(f"__fee{i}") for i, r in enumerate(fees)])
    pk = stored_keys(parent, keys, header, spec,
                     extra=[qcol(header.id_column).alias(pid)] +
                     [qcol(c).alias(f"__parent_{c}") for c in parent_cols])
    with_parent = attach_parent_id(keyed, pk, kn)
    carried = [pid] + [f"__parent_{c}" for c in parent_cols]
    long = unpivot_costs(with_parent, carried,
                         [(f"__fee{i}", r.cost_id) for i, r in enumerate(fees)])
    long = drop_zero_amounts(long, "fee_text", spec.fee_mode)
    fresh = new_cost_lines(long, lines, pid, "cost_id", amount_col)
    f = ctable.field(amount_col)
    return fresh.select(
        qcol(pid), F.col("cost_id"),
        convert(F.col("fee_text"), f.dataType, text_length(f), spec.date_pattern).alias(amount_col),
        *[qcol(f"__parent_{c}") for c in parent_cols])


def insert_cost_lines(staged: DataFrame, parent: DataFrame, lines: DataFrame, spec: LoadSpec,
                      start: int | None = None, parent_cols: Sequence[str] = (),
                      latest: DataFrame | None = None) -> DataFrame:
    """Fee lines to insert with fresh ids."""
    return rows_with_ids(cost_line_candidates(staged, parent, lines, spec, parent_cols, latest),
                         lines, spec.child.id_column, start)


def delete_cascade(parent: DataFrame, child: DataFrame, ids: DataFrame, parent_id: str,
                   child_parent_id: str, child_id: str, parent_name: str = "parent",
                   child_name: str = "child"):
    """Remove parents with the given ids and every child under them.

    Returns (remaining parents, remaining children, log of deleted rows as
    ``(table_name, row_id)``).  Children of other parents, and orphans, stay.
    """
    keys = ids.select(F.col(ids.columns[0]).alias("__del")).filter(F.col("__del").isNotNull())
    pkeys = keys.withColumnRenamed("__del", parent_id)
    ckeys = keys.withColumnRenamed("__del", child_parent_id)
    parents_left = parent.join(pkeys, parent_id, "left_anti")
    children_left = child.join(ckeys, child_parent_id, "left_anti")
    gone_parents = parent.join(pkeys, parent_id, "left_semi").select(
        F.lit(parent_name).alias("table_name"), qcol(parent_id).cast("bigint").alias("row_id"))
    gone_children = child.join(ckeys, child_parent_id, "left_semi").select(
        F.lit(child_name).alias("table_name"), qcol(child_id).cast("bigint").alias("row_id"))
    return parents_left, children_left, gone_parents.unionByName(gone_children)
