"""The corpus operators applied to whole tables: each function takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.llm import (
    contamination,
    digests,
    extraction,
    language,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    tokens,
    vector_codes,
    vectors,
    warc,
    whitening,
)
from freightdesk.session import checkpoint_dir, materialize

CAPACITY = 2048
SHARDS = [f"shard-{n:03d}" for n in range(64)]
NEIGHBOURS, COMPONENTS = 5, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def new_index(docs: DataFrame) -> digests.Index:
    """An empty digest index among the session's checkpoints, with buckets for as many texts as ``docs`` has."""
    spark, name = docs.sparkSession, f"text_digests_{uuid.uuid4().hex}"
    buckets = max(digests.BUCKETS, docs.count() // digests.BUCKET_ROWS)
    return digests.open_index(spark, name, f"{checkpoint_dir(spark)}/{name}", buckets)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train(docs.where("NOT held_out"))
    return language.predict(docs, model).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1).select("doc_id", "held_out", "lang_pred", "score")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality model of four fifths of the labelled documents."""
    learned = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", "quality")
    return quality.train(docs.select("doc_id", "text").join(learned, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences, with a checksum of each piece's ids."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``; of the ids, only their checksum is kept."""
    pieces = tokens.token_pieces(docs, tokenizer_file(), CAPACITY)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CAPACITY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read each back through the capture index."""
    pages = _table(spark, folder, "pages")
    archive = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    manifest = warc.write_archive(pages, archive)
    return warc.look_up(pages, manifest, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, written to 64 shards and read back from them."""
    path = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    docs = _table(spark, folder, "documents")
    placed = sharding.place(docs, "doc_id", SHARDS)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharding.write_shards(placed, path, 1 + total // (len(SHARDS) * sharding.FILE_BYTES))
    return spark.read.schema(placed.schema).parquet(path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    docs = _table(spark, folder, "documents")
    found = digests.deduplicate(docs, new_index(docs))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest others of every fiftieth vector, among all vectors."""
    rows = _table(spark, folder, "embeddings")
    index = neighbours.build_index(rows, "vec_id", "embedding", NEIGHBOURS)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = rows.where("vec_id % 50 = 0")
    return neighbours.search(index, queries, "vec_id", "embedding", NEIGHBOURS).withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the strongest components of the distinct vectors, one row for each component."""
    rows, length = vectors.usable(_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    whole = whitening.whole_vectors(rows, "embedding", length, vector_codes.SCALE)
    distinct = whitening.distinct_vectors(whole, "embedding")
    model = whitening.fit(distinct, COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitening.whiten(whole, "embedding", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"),
        F.lit(whitening.identity_error(distinct, model)).alias("identity_error"))


def vectors_as_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code with its error, beside the error of all vectors with its label."""
    rows, _ = vectors.usable(_table(spark, folder, "embeddings"), "embedding")
    books = vector_codes.train(rows, "vec_id", "embedding")
    coded = materialize(vector_codes.encode(rows, "embedding", books).select("vec_id", "label", "code", "error"))
    sums = coded.groupBy(F.col("label").alias("same")).agg(
        F.expr("CAST(least(sum(CAST(error AS DECIMAL(19, 0))), 9223372036854775807) AS LONG)").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
