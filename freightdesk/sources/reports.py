"""Reading delimited text reports: decode, drop noise, split, name the cells.

A report file is legacy-encoded (windows-1251), tab-separated and unquoted,
with one header line and CR-terminated records; in a CRLF file every data
record after the header starts with an LF.  Records arrive as rows
``(file_path, record_no, record)``, ``record_no`` 0 being the header and
``record`` the raw bytes, either from a table or from files read with
``spark.read.text(lineSep="\\r")`` (``records_from_files``).

The reader drops noise records (a lone LF, a totals footer, an empty first
cell), deletes embedded LFs and splits at every TAB.  Each file is named by
its own header, so files whose columns come in different orders combine by
name.  Files that cannot be read safely are quarantined with their reasons:
a header naming one column twice, a record wider than its header, a cell
over the 255-character staging width.

Everything is a DataFrame expression: ``decode`` + ``translate`` for the code
page, ``split``/``get``/``array_position`` for cells, grouped aggregates for
per-file checks.  Headers join the data records by ``file_path``; adaptive
execution broadcasts them when they are small and splits a skewed file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from freightdesk.functions.codepage import decode_bytes
from freightdesk.functions.convert import TEXT_LENGTH, qcol
from freightdesk.presets import KINDS
from freightdesk.session import materialize

ENCODING = "windows-1251"
SEP = "\t"
FOOTER = "Итого"  # first word of the totals line at the end of a report

BLANK = "blank"
FOOTER_REASON = "footer"
EMPTY_FIRST = "empty_first_cell"
DUPLICATE_HEADER = "duplicate_header"
WIDE_RECORD = "wide_record"
OVERLONG_CELL = "overlong_cell"

RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("record_no", T.IntegerType(), False),
    T.StructField("record", T.BinaryType(), False),
])


def _sep_regex(sep: str) -> str:
    """A regex matching any single character of ``sep``."""
    return "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in sep) + "]"


def kind_of(path: Column) -> Column:
    """The document kind: the first folder named after one; '' without any."""
    return F.regexp_extract(path, "/(" + "|".join(KINDS) + ")/", 1)


# -- records ----------------------------------------------------------------

def records_from_files(spark: SparkSession, paths: str | Sequence[str],
                       line_ending: str = "\r") -> DataFrame:
    """Raw records of report files as ``(file_path, record_no, record)``.

    Files are read as text split at ``line_ending`` (CR for CRLF reports,
    so every data record keeps its leading LF, exactly like a table of
    records).  The text source hands over each line's bytes unchanged, and
    a cast to binary keeps them so, whatever the code page.

    Record numbers follow file order without moving a file into one task:
    each input split of a file is counted (one row per split), a running sum
    over a file's splits gives each split's first record number, and a row's
    number is that plus its position inside the split.  The records are
    written first, so both passes see the same splits.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", line_ending).text(list(paths))
    tagged = materialize(raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
        F.col("value").cast("binary").alias("record"),
    ))
    splits = tagged.groupBy("file_path", "__block").agg(
        F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("file_path").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "__block", "__first",
                           F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__start"))
    out = tagged.join(splits, ["file_path", "__block"], "inner").select(
        "file_path",
        (F.col("__start") + F.col("__seq") - F.col("__first")).cast("int").alias("record_no"),
        "record")
    # A file ending in a line break gives no record after it.
    return out.filter(F.length("record") > 0)


def decoded(records: DataFrame, encoding: str = ENCODING, dedupe: bool = False) -> DataFrame:
    """Records with their text decoded: ``(file_path, record_no, text)``.

    A table of records has each ``(file_path, record_no)`` once.  Where copies
    can arrive, as in a stream, ``dedupe`` counts them once.
    """
    if dedupe:
        records = records.dropDuplicates(["file_path", "record_no"])
    return records.select("file_path", F.col("record_no").cast("int").alias("record_no"),
                          decode_bytes(F.col("record"), encoding).alias("text"))


def headers(text: DataFrame, sep: str = SEP) -> DataFrame:
    """One row per file: ``file_path``, ``kind``, ``header`` text and ``names`` array."""
    h = text.filter(F.col("record_no") == 0)
    return h.select("file_path", kind_of(F.col("file_path")).alias("kind"),
                    F.col("text").alias("header"),
                    F.split(F.col("text"), _sep_regex(sep), -1).alias("names"))


def noise_reason(text: Column, footer: str = FOOTER, sep: str = SEP) -> Column:
    """Why a data record is noise, or NULL for a record to keep."""
    return (F.when(text == "\n", F.lit(BLANK))
            .when(F.instr(text, "\n" + footer) > 0, F.lit(FOOTER_REASON))
            .when(F.instr(text, "\n" + sep[0]) > 0, F.lit(EMPTY_FIRST)))


def data_records(text: DataFrame, footer: str = FOOTER, sep: str = SEP) -> DataFrame:
    """Data records with their noise reason: ``(file_path, record_no, text, reason)``."""
    d = text.filter(F.col("record_no") > 0)
    return d.select("*", noise_reason(F.col("text"), footer, sep).alias("reason"))


def noise_records(text: DataFrame, footer: str = FOOTER, sep: str = SEP) -> DataFrame:
    """Dropped data records with the reason: blank, footer or empty first cell."""
    return data_records(text, footer, sep).filter(F.col("reason").isNotNull()).select(
        "file_path", "record_no", "reason")


def split_fields(text: DataFrame, sep: str = SEP, footer: str = FOOTER) -> DataFrame:
    """Kept data records, LFs deleted, split at every separator character."""
    kept = data_records(text, footer, sep).filter(F.col("reason").isNull())
    return kept.select("file_path", "record_no",
                       F.split(F.regexp_replace(F.col("text"), "\n", ""), _sep_regex(sep),
                               -1).alias("fields"))


# -- file checks ------------------------------------------------------------

def header_audit(hdr: DataFrame) -> DataFrame:
    """Each header position: ``file_path, kind, position, column_name, is_duplicate``.

    A header is a short array, so repeats are found inside the row with a
    higher-order ``filter``; no shuffle is needed.
    """
    exploded = hdr.select("file_path", "kind", "names",
                          F.posexplode("names").alias("pos", "column_name"))
    repeats = F.size(F.filter(F.col("names"), lambda y: y == F.col("column_name")))
    return exploded.select(
        "file_path", "kind", (F.col("pos") + 1).cast("int").alias("position"),
        "column_name", (repeats > 1).alias("is_duplicate"))


def duplicated_name(names: Column) -> Column:
    """The first name that occurs twice in a header, or NULL."""
    dup = F.filter(names, lambda x: F.size(F.array_remove(names, x)) < F.size(names) - 1)
    return F.get(dup, 0)


def malformed_files(text: DataFrame, limit: int = TEXT_LENGTH, sep: str = SEP,
                    footer: str = FOOTER) -> DataFrame:
    """Quarantine list: ``(file_path, reason, first_record)`` per file and reason."""
    hdr = headers(text, sep)
    dup = hdr.filter(F.size(F.array_distinct("names")) < F.size("names")).select(
        "file_path", F.lit(DUPLICATE_HEADER).alias("reason"), F.lit(0).alias("first_record"))
    fields = split_fields(text, sep, footer)
    width = hdr.select("file_path", F.size("names").alias("width"))
    wide = fields.join(width, "file_path", "inner").filter(
        F.size("fields") > F.col("width")).groupBy("file_path").agg(
        F.min("record_no").alias("first_record")).select(
        "file_path", F.lit(WIDE_RECORD).alias("reason"), "first_record")
    long_ = fields.filter(F.exists("fields", lambda x: F.length(x) > limit)).groupBy(
        "file_path").agg(F.min("record_no").alias("first_record")).select(
        "file_path", F.lit(OVERLONG_CELL).alias("reason"), "first_record")
    return dup.unionByName(wide).unionByName(long_).select(
        "file_path", "reason", F.col("first_record").cast("int").alias("first_record"))


def barred_files(malformed: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Distinct files quarantined for any of ``reasons``."""
    return malformed.filter(F.col("reason").isin(list(reasons))).select("file_path").distinct()


def overlong_cells(text: DataFrame, limit: int = TEXT_LENGTH, sep: str = SEP,
                   footer: str = FOOTER) -> DataFrame:
    """Cells over ``limit`` characters: file, record, position, header name, length."""
    fields = split_fields(text, sep, footer)
    long_ = fields.filter(F.exists("fields", lambda x: F.length(x) > limit)).select(
        "file_path", "record_no", F.posexplode("fields").alias("pos", "value")).filter(
        F.length("value") > limit)
    hdr = headers(text, sep).select("file_path", "names")
    return long_.join(hdr, "file_path", "left").select(
        "file_path", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
        F.get(F.col("names"), F.col("pos")).alias("column_name"),
        F.length("value").cast("int").alias("length"))


# -- cells ------------------------------------------------------------------

def named_records(text: DataFrame, sep: str = SEP, footer: str = FOOTER,
                  exclude: DataFrame | None = None) -> DataFrame:
    """Kept data records with their file's header: ``file_path, record_no, names, fields``.

    ``exclude`` lists files to leave out (a ``file_path`` column).
    """
    fields = split_fields(text, sep, footer)
    hdr = headers(text, sep).select("file_path", "names")
    if exclude is not None:
        fields = fields.join(exclude, "file_path", "left_anti")
        hdr = hdr.join(exclude, "file_path", "left_anti")
    return fields.join(hdr, "file_path", "inner")


def cells(named: DataFrame) -> DataFrame:
    """One row per record and header position: the field, NULL beyond a short record."""
    ex = named.select("file_path", "record_no", "fields",
                      F.posexplode("names").alias("pos", "column_name"))
    return ex.select("file_path", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
                     "column_name", F.get(F.col("fields"), F.col("pos")).alias("value"))


def by_name(named: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_path",
                                                                            "record_no")) -> DataFrame:
    """Place each record's fields into ``columns`` by header name.

    A column missing from a file's header is NULL there; a header name not
    among ``columns`` is dropped.  No shuffle: each record carries its
    header.  All cells are found in one expression, so later steps that use
    a cell several times don't search the header again.
    """
    out = [qcol(c) for c in keep]
    wanted = F.array(*[F.lit(c) for c in columns]).cast("array<string>")
    found = F.transform(wanted, lambda c: F.get(F.col("fields"), F.array_position(F.col("names"), c).cast("int") - 1))
    return named.select(*out, found.alias("__cells")).select(
        *out, *[F.get(F.col("__cells"), F.lit(i)).alias(c) for i, c in enumerate(columns)])


def read_report(spark: SparkSession, paths: str | Sequence[str], sep: str = SEP,
                encoding: str = ENCODING, line_ending: str = "\r",
                strict: bool = True) -> DataFrame:
    """Read report files into cells ``(file_path, record_no, position, column_name, value)``.

    With ``strict`` a header naming a column twice, or a record wider than
    its header, fails the read with an error naming the file (and the
    column); otherwise such files are left out.
    """
    text = decoded(records_from_files(spark, paths, line_ending), encoding)
    named = named_records(text, sep)
    if strict:
        hdr = headers(text, sep)
        bad_header = F.when(
            F.size(F.array_distinct("names")) < F.size("names"),
            F.raise_error(F.concat(F.lit("duplicate column "), duplicated_name(F.col("names")),
                                   F.lit(" in header of "), F.col("file_path"))))
        checked = named.join(hdr.select("file_path", bad_header.alias("__bad")), "file_path")
        wide = F.when(F.size("fields") > F.size("names"), F.raise_error(F.concat(
            F.lit("record "), F.col("record_no").cast("string"), F.lit(" of "),
            F.col("file_path"), F.lit(" is wider than its header"))))
        named = checked.filter(F.coalesce(F.col("__bad").isNull(), F.lit(True))
                               & F.coalesce(wide.isNull(), F.lit(True))).drop("__bad")
        return cells(named)
    bad = barred_files(malformed_files(text, sep=sep), [DUPLICATE_HEADER, WIDE_RECORD])
    return cells(named_records(text, sep, exclude=bad))


def report_headers(spark: SparkSession, paths: str | Sequence[str], sep: str = SEP,
                   encoding: str = ENCODING, line_ending: str = "\r") -> DataFrame:
    """Header audit of report files: each column with its position and repeats."""
    text = decoded(records_from_files(spark, paths, line_ending), encoding)
    return header_audit(headers(text, sep))


def layouts(hdr: DataFrame, sep: str = SEP) -> DataFrame:
    """Files grouped by exact header per kind: header, file count, first file."""
    return hdr.groupBy("kind", F.col("header")).agg(
        F.count(F.lit(1)).alias("files"), F.min("file_path").alias("first_file")).select(
        "kind", F.replace(F.col("header"), F.lit(sep), F.lit(" | ")).alias("header"),
        "files", "first_file")
