"""Jobs over stored fee lines, the cost dictionary and the column mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.operators.tables import (
    distinct_values,
    label_costs,
    select_where,
    sorted_by,
    union_with_all,
)
from freightdesk.sources.tables import Tables

DELIVERY_AND_REMOVAL = 3
VPU_SOURCE = "SrcTableVPU"


def label_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fee line with its cost name from the dictionary."""
    t = Tables(spark, folder)
    return label_costs(t["statement_costs"], t["cost_names"])


def mapping_with_cost_names(spark: SparkSession, folder: str) -> DataFrame:
    """The column mapping with each fee rule's cost name, as the mapping view shows it."""
    t = Tables(spark, folder)
    return label_costs(t["field_rules"], t["cost_names"])


def cost_lines_of_type(spark: SparkSession, folder: str,
                       cost_id: int | None = DELIVERY_AND_REMOVAL) -> DataFrame:
    """Stored fee lines of one cost id (every line when ``cost_id`` is None)."""
    lines = Tables(spark, folder)["statement_costs"]
    return select_where(lines, "cost_id", cost_id).select("cost_line_id", "statement_id", "amount")


def cost_names_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The cost dictionary ordered by name, ties by id."""
    names = Tables(spark, folder)["cost_names"]
    return sorted_by(names, ["cost_name", "cost_id"])


def statement_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored statement's total against the sum of its stored fee lines."""
    t = Tables(spark, folder)
    per = t["statement_costs"].groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("lines_sum"))
    out = t["statements"].select("statement_id", "total").join(per, "statement_id", "left")
    lines_sum = F.coalesce(F.col("lines_sum"), F.lit(0.0))
    return out.select("statement_id", "total",
                      F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                      lines_sum.alias("lines_sum"), (F.col("total") - lines_sum).alias("diff"))


def cost_totals_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of stored fee lines per cost id, named from the dictionary."""
    t = Tables(spark, folder)
    per = t["statement_costs"].groupBy("cost_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount_sum"),
        F.count(F.when(F.col("amount").isNull(), F.lit(1))).alias("null_amounts"))
    named = label_costs(per, t["cost_names"])
    return named.select("cost_id", "cost_name", "lines", "amount_sum", "null_amounts")


def approx_fee_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fee amounts per cost id.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / ``accuracy``) and merges sketches across partitions.
    """
    lines = Tables(spark, folder)["statement_costs"]
    rows = lines.filter(F.col("cost_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    per = rows.groupBy("cost_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("cost_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_wagons_per_owner(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct wagons per owner code (HyperLogLog++)."""
    cars = Tables(spark, folder)["bill_cars"]
    return cars.groupBy("car_owner_okpo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("car_num", rsd).alias("wagons"))


def rules_for_source(spark: SparkSession, folder: str, source: str | None = VPU_SOURCE) -> DataFrame:
    """Mapping rows of one source table (every row when ``source`` is None)."""
    rules = Tables(spark, folder)["field_rules"]
    return select_where(rules, F.trim("src_table"), source).select(
        "rule_id", "src_field", "dst_table", "dst_field", "cost_id")


def distinct_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The source tables the mapping knows, trimmed of spaces."""
    rules = Tables(spark, folder)["field_rules"]
    return distinct_values(rules, F.trim("src_table"), "src_table")


def source_tables_with_all(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping's source tables plus the entry that stands for all of them."""
    return union_with_all(distinct_source_tables(spark, folder))
