"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, that any number of
batches share. A batch's distinct digests meet it in a sort-merge anti-join;
those that it lacks are appended together with the document that stays.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 64
#: Texts for each bucket of an index, about 400 MB.
BUCKET_ROWS = 10_000_000


class Index(NamedTuple):
    table: str
    buckets: int


def open_index(spark: SparkSession, name: str, path: str, buckets: int = BUCKETS) -> Index:
    """Register the index at ``path`` as table ``name``, made empty where there is none.

    An index keeps the number of buckets that it was made with: give the same
    number whenever it is opened.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
        LOCATION '{path.replace("'", chr(92) + "'")}'""")
    return Index(name, buckets)


def deduplicate(docs: DataFrame, index: Index) -> DataFrame:
    """Decide on every row of ``docs(doc_id, text)`` and add what is new to ``index``.

    Returns (doc_id, keep_id, group_size, kept, digest) for each row. Texts are
    equal when they are identical after each run of ASCII white space became
    one space. Of equal texts in the first batch that has them, the row with
    the smallest doc_id stays, and ``keep_id`` names it in later batches too.
    ``group_size`` counts the batch's rows with that text.

    A null text counts as empty. Where several rows repeat the doc_id that
    stays, one of them is kept. Rows with a null doc_id stay only where no
    other row has their text. Other columns are ignored. A batch that is run
    again after a failure gets the same decisions as before.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest_of("text").alias("digest"))
                       .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")))
    texts = materialize(rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.sum("copies").alias("group_size")))
    known = spark.table(index.table)
    new = texts.hint("merge").join(known, "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
    new.repartition(index.buckets, "digest").write.insertInto(index.table)
    spark.catalog.refreshTable(index.table)
    # Written, so that Spark may split a text with very many copies instead of keeping to the index's buckets.
    kept = materialize(texts.hint("merge").join(spark.table(index.table), "digest"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return (rows.join(kept, "digest").withColumn("copy", each).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"))


def digest_of(text: str) -> F.Column:
    """SHA-256 of a text with each run of white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "), 256))


def without_copies(docs: DataFrame, index: Index) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all their columns."""
    kept = deduplicate(docs, index).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_digest"))
    marked = docs.withColumn("_digest", digest_of("text"))
    same = marked["doc_id"].cast("long").eqNullSafe(kept["_kept_id"]) & (marked["_digest"] == kept["_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")
