"""Small made-up document tables and specs shared by the operator tests."""

from __future__ import annotations

from pyspark.sql import types as T

from freightdesk.spec import FieldRule, LoadSpec, TableSpec

HEADER = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_no", T.StringType()),
    T.StructField("station", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])
CHILD = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("note", T.StringType()),
])
COSTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("cost_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
])

HEADER_RULES = (
    FieldRule(1, "Src", "doc", "docs", "doc_no", key=True, version_role=1),
    FieldRule(2, "Src", "created", "docs", "created_at", version_role=2),
    FieldRule(3, "Src", "status", "docs", "status", update=True),
)
STAGE = "doc string, created string, status string"


def header_spec(order="text", **kw) -> LoadSpec:
    return LoadSpec("Src", TableSpec("docs", HEADER, "doc_id"), HEADER_RULES,
                    status_field="status", excluded_status=("spoiled",), order=order, **kw)


def child_spec() -> LoadSpec:
    rules = HEADER_RULES + (
        FieldRule(4, "Src", "item", "lines", "item", parent_table="docs", key=True),
        FieldRule(5, "Src", "note", "lines", "note", parent_table="docs"),
    )
    return LoadSpec("Src", TableSpec("docs", HEADER, "doc_id"), rules,
                    child=TableSpec("lines", CHILD, "line_id"), parent_id="doc_id")


def cost_spec(mode="text") -> LoadSpec:
    rules = HEADER_RULES + tuple(
        FieldRule(10 + i, "Src", f"fee{i}", "costs", "amount", parent_table="docs", cost_id=i)
        for i in range(1, 6))
    return LoadSpec("Src", TableSpec("docs", HEADER, "doc_id"), rules,
                    child=TableSpec("costs", COSTS, "line_id"), parent_id="doc_id",
                    status_field="status", excluded_status=("spoiled",), fee_mode=mode)
