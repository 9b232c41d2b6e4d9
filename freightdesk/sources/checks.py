"""Checks of report files against the column mapping and the target schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import convertible, is_blank
from freightdesk.presets import KINDS


def kind_sources(spark: SparkSession) -> DataFrame:
    """``(kind, source)``: which mapping source each report folder feeds."""
    rows = [(k.folder, k.source) for k in KINDS.values()]
    return spark.createDataFrame(rows, "kind string, source string")


def trimmed_rules(field_rules: DataFrame) -> DataFrame:
    """Mapping rows with every text value trimmed of spaces."""
    return field_rules.select(
        "rule_id",
        F.trim("src_table").alias("source"),
        F.trim("src_field").alias("src_field"),
        F.trim("dst_table").alias("dst_table"),
        F.trim("dst_field").alias("dst_field"),
        F.trim("parent_table").alias("parent_table"),
        "id_field", "update_field", "actual_field", "cost_id",
    )


def missing_fields(hdr: DataFrame, field_rules: DataFrame) -> DataFrame:
    """Mapped source columns each file's header lacks: ``(file_path, rule_id, src_field)``.

    Header names and rule fields compare trimmed of spaces, otherwise
    exactly.
    """
    spark = hdr.sparkSession
    rules = trimmed_rules(field_rules).select("rule_id", "source", "src_field")
    files = hdr.join(F.broadcast(kind_sources(spark)), "kind", "inner").select(
        "file_path", "source", F.transform("names", lambda x: F.trim(x)).alias("tnames"))
    joined = files.join(rules, "source", "inner")
    return joined.filter(~F.array_contains(F.col("tnames"), F.col("src_field"))).select(
        "file_path", "rule_id", "src_field")


def missing_list(missing: DataFrame) -> DataFrame:
    """One row per file: its missing columns joined with ', ' in rule order."""
    per = missing.groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.struct("rule_id", "src_field"))).alias("m"))
    return per.select("file_path", F.array_join(
        F.transform("m", lambda x: x.getField("src_field")), ", ").alias("missing"))


def target_types(tables: dict[str, DataFrame]) -> list[tuple[str, str, T.DataType]]:
    """``(table, column, type)`` for every column of the target tables (schema only)."""
    out = []
    for name, df in tables.items():
        for f in df.schema.fields:
            out.append((name, f.name, f.dataType))
    return out


def mapped_types(spark: SparkSession, field_rules: DataFrame,
                 tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, T.DataType]]:
    """Each rule's source, trimmed source column and target type name.

    Returns the DataFrame ``(source, src_field, target_type)`` (distinct) and
    the type objects by name.
    """
    types = target_types(tables)
    by_name = {t.simpleString(): t for _, _, t in types}
    tdf = spark.createDataFrame([(a, b, t.simpleString()) for a, b, t in types],
                                "dst_table string, dst_field string, target_type string")
    rules = trimmed_rules(field_rules).select("source", "src_field", "dst_table", "dst_field")
    mapped = rules.join(F.broadcast(tdf), ["dst_table", "dst_field"], "inner").select(
        "source", "src_field", "target_type").distinct()
    return mapped, by_name


def conversion_failures(cells_df: DataFrame, field_rules: DataFrame,
                        tables: dict[str, DataFrame]) -> DataFrame:
    """Non-blank mapped cells that do not convert to their target type.

    ``cells_df`` has ``file_path, record_no, column_name, value`` and the
    file's ``kind``.  One row per failing cell and distinct target type.
    """
    spark = cells_df.sparkSession
    mapped, types = mapped_types(spark, field_rules, tables)
    mapped = mapped.filter(F.col("target_type") != "string")
    mapped = mapped.join(F.broadcast(kind_sources(spark)), "source").select(
        "kind", F.col("src_field").alias("__name"), "target_type")
    c = cells_df.select("file_path", "record_no", "column_name", "value", "kind",
                        F.trim("column_name").alias("__name"))
    joined = c.join(mapped, ["kind", "__name"], "inner")
    ok = None
    for name, dtype in types.items():
        if isinstance(dtype, T.StringType):
            continue
        branch = convertible(F.col("value"), dtype)
        ok = F.when(F.col("target_type") == name, branch) if ok is None else ok.when(
            F.col("target_type") == name, branch)
    if ok is None:
        return joined.limit(0).select("file_path", "record_no", "column_name", "value",
                                      "target_type")
    bad = joined.filter(~is_blank(F.col("value")) & ~F.coalesce(ok, F.lit(True)))
    return bad.select("file_path", "record_no", "column_name", "value", "target_type").distinct()


def spec_findings(field_rules: DataFrame, tables: dict[str, DataFrame],
                  sources: Sequence[str] | None = None) -> DataFrame:
    """Mapping problems that make a load invalid: ``(src_table, rule_id, error)``.

    ``unknown_table``, ``unknown_column``, ``duplicate_cost_id`` per rule;
    ``no_key``, ``no_version``, ``no_group`` per source whose header rules
    lack a key, a version or a version group.
    """
    spark = field_rules.sparkSession
    types = target_types(tables)
    cols = spark.createDataFrame([(a, b) for a, b, _ in types], "dst_table string, dst_field string")
    names = spark.createDataFrame([(n,) for n in tables], "dst_table string")
    rules = trimmed_rules(field_rules)
    unknown_table = rules.join(F.broadcast(names), "dst_table", "left_anti").select(
        F.col("source").alias("src_table"), "rule_id", F.lit("unknown_table").alias("error"))
    known = rules.join(F.broadcast(names), "dst_table", "left_semi")
    unknown_col = known.join(F.broadcast(cols), ["dst_table", "dst_field"], "left_anti").select(
        F.col("source").alias("src_table"), "rule_id", F.lit("unknown_column").alias("error"))
    fees = rules.filter(F.col("cost_id").isNotNull())
    shared = fees.groupBy("source", "cost_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    dup = fees.join(shared, ["source", "cost_id"], "left_semi").select(
        F.col("source").alias("src_table"), "rule_id", F.lit("duplicate_cost_id").alias("error"))
    header = rules.filter(F.col("parent_table").isNull() | (F.col("parent_table") == ""))
    per = rules.select("source").distinct().join(
        header.groupBy("source").agg(
            F.max(F.col("id_field").cast("int")).alias("k"),
            F.max((F.col("actual_field") == 2).cast("int")).alias("v"),
            F.max((F.col("actual_field") == 1).cast("int")).alias("g")),
        "source", "left")
    src_level = per.select(
        F.col("source").alias("src_table"),
        F.array_compact(F.array(
            F.when(F.coalesce("k", F.lit(0)) == 0, F.lit("no_key")),
            F.when(F.coalesce("v", F.lit(0)) == 0, F.lit("no_version")),
            F.when(F.coalesce("g", F.lit(0)) == 0, F.lit("no_group")))).alias("errs"))
    src_level = src_level.select("src_table", F.lit(None).cast("int").alias("rule_id"),
                                 F.explode("errs").alias("error"))
    out = unknown_table.unionByName(unknown_col).unionByName(dup).unionByName(src_level)
    if sources is not None:
        out = out.filter(F.col("src_table").isin(list(sources)))
    return out
