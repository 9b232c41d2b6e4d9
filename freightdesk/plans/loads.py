"""The load runner: insert headers, update headers, insert children.

One runner serves all four document kinds.  Each step sees the previous
step's output.  A step is materialised (checkpointed) inside its own error
boundary, so a bad value fails only that step: the step reports its error
and 0 rows, its table stays as it was, and the later steps still run
(``fail_fast`` re-raises instead).  Before any step the mapping is checked
and every mapped column must exist in the staged batch.

The result holds the new tables as DataFrames, the per-step results and the
net change log; ``history.write_changes`` writes what the load changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import qcol
from freightdesk.operators.changes import StepResult, load_summary
from freightdesk.operators.ids import assign_ids_counted, max_id
from freightdesk.operators.merge import (
    apply_updates,
    child_candidates,
    cost_line_candidates,
    insert_candidates,
    latest_rows,
    update_matches,
)
from freightdesk.presets import Kind, make_spec
from freightdesk.session import materialize, materialize_counted
from freightdesk.spec import LoadSpec


class MissingFieldsError(ValueError):
    """The staged batch lacks columns the mapping reads; the import aborts."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("mapped columns missing from the batch: " + ", ".join(missing))


def error_text(exc: BaseException) -> str:
    """The kind and whole text of a failed step's error."""
    return f"{type(exc).__name__}: {exc}"


@dataclass
class LoadResult:
    """New tables, step results and net change log of one load."""

    kind: Kind
    tables: dict[str, DataFrame]
    steps: list[StepResult]
    changes: DataFrame
    inserted: DataFrame | None = None
    matched: DataFrame | None = None
    children: DataFrame | None = None
    update_columns: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    def summary(self, spark: SparkSession, **extra) -> DataFrame:
        return load_summary(spark, self.steps, extra or None)


def check_batch(staged: DataFrame, spec: LoadSpec) -> None:
    """Raise when the mapping is invalid or the batch lacks a mapped column."""
    spec.check()
    have = set(staged.columns)
    missing = [f for f in spec.source_fields() if f not in have]
    if missing:
        raise MissingFieldsError(missing)


def _run_step(step: StepResult, fn, fail_fast: bool):
    """Run one step inside its error boundary.

    ``fn`` returns the step's rows, or ``(rows, count)`` when the count is
    already known from writing them.
    """
    try:
        result = fn()
        rows, count = result if isinstance(result, tuple) else (result, None)
        step.rows = rows
        if count is None:
            count = rows.count() if rows is not None else 0
        step.rows_affected = count
        return rows
    except Exception as exc:
        if fail_fast:
            raise
        step.error = error_text(exc)
        step.rows_affected = 0
        step.rows = None
        return None


def run_load(kind: Kind, spec: LoadSpec, staged: DataFrame, header: DataFrame,
             child: DataFrame | None = None) -> LoadResult:
    """Run the steps of one load of ``kind`` and return its result."""
    spark = staged.sparkSession
    check_batch(staged, spec)
    idc = spec.header.id_column
    log_cols = list(kind.log_columns)
    steps: list[StepResult] = []

    # Step 1: insert the latest versions of unseen documents.
    s1 = StepResult(1, kind.header, "I")
    steps.append(s1)
    picked: list[DataFrame] = []

    has_children = kind.child is not None and child is not None and spec.child is not None

    def insert_step():
        # The pick is written once only when the child step reuses it.
        latest = latest_rows(staged, spec, status=True)
        if has_children:
            mapped = [qcol(f) for f in spec.source_fields()]
            latest = materialize(latest.select(*mapped))
        picked.append(latest)
        candidates = insert_candidates(staged, header, spec, latest)
        return assign_ids_counted(candidates, max_id(header, idc), idc)

    inserted = _run_step(s1, insert_step, spec.fail_fast)
    header_after = header if inserted is None else header.unionByName(
        inserted, allowMissingColumns=True)

    # Step 2: overwrite flagged columns of every matching row.
    s2 = StepResult(2, kind.header, "U")
    steps.append(s2)
    ups = [r.dst_field for r in spec.update_rules]
    matched = None
    if ups:
        matched = _run_step(
            s2, lambda: materialize_counted(
                update_matches(staged, header_after, spec, keep=log_cols)),
            spec.fail_fast)
    new_header = header_after if matched is None else apply_updates(header_after, matched, idc, ups)

    tables = {kind.header: new_header}
    children = None
    if has_children:
        s3 = StepResult(3, kind.child, "I")
        steps.append(s3)
        cid = spec.child.id_column
        candidates_of = cost_line_candidates if spec.fee_rules else child_candidates

        def child_step():
            latest = picked[0] if picked else None
            candidates = candidates_of(staged, new_header, child, spec, log_cols, latest)
            return assign_ids_counted(candidates, max_id(child, cid), cid)

        children = _run_step(s3, child_step, spec.fail_fast)
        if children is None:
            tables[kind.child] = child
        else:
            plain = children.select(*[c for c in children.columns if not c.startswith("__parent_")])
            tables[kind.child] = child.unionByName(plain, allowMissingColumns=True).select(
                *[qcol(c) for c in child.columns])

    changes = change_log(kind, spark, inserted, matched, children)
    return LoadResult(kind, tables, steps, changes, inserted, matched, children, tuple(ups))


def change_log(kind: Kind, spark: SparkSession, inserted: DataFrame | None,
               matched: DataFrame | None, children: DataFrame | None) -> DataFrame:
    """Net change log: inserted headers 'I', other matched headers 'U', new children 'I'.

    Columns: ``table_name``, the kind's log columns, the child's log column
    (NULL on header rows, for kinds with children) and ``op``.
    """
    idc = kind.header_id
    cols = list(kind.log_columns)
    child_col = kind.child_log_column
    frames = []

    def header_rows(df: DataFrame, op: str) -> DataFrame:
        out = [F.lit(kind.header).alias("table_name")] + [qcol(c) for c in cols]
        if child_col:
            out.append(F.lit(None).cast("int").alias(child_col))
        return df.select(*out, F.lit(op).alias("op"))

    if inserted is not None:
        frames.append(header_rows(inserted, "I"))
    if matched is not None:
        rest = matched
        if inserted is not None:
            rest = matched.join(inserted.select(qcol(idc)), idc, "left_anti")
        frames.append(header_rows(rest, "U"))
    if children is not None and child_col:
        frames.append(children.select(
            F.lit(kind.child).alias("table_name"),
            *[qcol(f"__parent_{c}").alias(c) for c in cols],
            qcol(child_col), F.lit("I").alias("op")))
    schema_cols = ["table_name"] + cols + ([child_col] if child_col else []) + ["op"]
    if not frames:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in schema_cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*[qcol(c) for c in schema_cols])


def load_documents(kind: Kind, staged: DataFrame, field_rules: DataFrame, header: DataFrame,
                   child: DataFrame | None = None, **options) -> LoadResult:
    """Load one staged batch of ``kind``: the spec comes from the mapping and the targets.

    ``options`` override spec settings such as ``order="typed"``,
    ``fee_mode="numeric"``, ``case_sensitive=True`` or ``fail_fast=True``.
    """
    spec = make_spec(kind, field_rules, header, child, **options)
    return run_load(kind, spec, staged, header, child)
