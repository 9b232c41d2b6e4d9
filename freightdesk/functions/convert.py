"""Cell conversions from staged text to typed target columns.

Every staged cell is text.  A target column's Spark type picks the
conversion, the way a database casts text into a typed column:

* blank (NULL, empty or spaces only) is NULL for every type;
* text is cut to the column's length (255 unless the field says otherwise);
* integers are signed decimal digits with optional surrounding spaces;
* floating numbers take a decimal comma and must be finite;
* decimals round half away from zero to the column's scale;
* timestamps are day first, ``d.M.yyyy[ H:mm[:ss]]``;
* bits are ``true``/``false`` or an integer, non-zero meaning true.

A non-blank cell that does not convert fails the action with an error that
names the value and the target type (``raise_error``), so a load never stores
a silently wrong value.  All conversions are built-in Column expressions and
stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LENGTH = 255
DATE_PATTERN = "d.M.yyyy[ H:mm[:ss]]"

NUMBER_RE = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"
DATE_RE = r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and spaces-only cells."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_to_null(c: Column | str) -> Column:
    """Empty and spaces-only text becomes NULL; other text is unchanged."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def norm_text(c: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison form of a text value: trailing spaces dropped, case folded.

    Leading spaces count.  This is how keys and statuses are compared; stored
    values keep their original spelling.
    """
    c = F.rtrim(_col(c))
    return c if case_sensitive else F.lower(c)


def text_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """A text business-key part: NULL when blank, else ``norm_text``."""
    c = _col(c)
    return F.when(F.trim(c) != "", norm_text(c, case_sensitive))


def _fail(c: Column, type_name: str) -> Column:
    return F.raise_error(
        F.concat(F.lit("cannot convert '"), c, F.lit(f"' to {type_name}"))
    )


def _checked(c: Column, value: Column, type_name: str) -> Column:
    """``value`` (NULL when the cell does not convert); NULL for a blank cell;
    an error for any other cell whose ``value`` is NULL.

    ``value`` is evaluated once per cell: ``coalesce`` only looks at the
    blank test and the error when the conversion gave nothing.
    """
    return F.coalesce(value, F.when(F.trim(c) != "", _fail(c, type_name)))


def to_text(c: Column | str, length: int = TEXT_LENGTH) -> Column:
    """Text cut to ``length`` characters; blank is NULL."""
    c = _col(c)
    return F.when(F.trim(c) != "", F.substring(c, 1, length))


def int_value(c: Column, dtype: T.DataType = T.IntegerType()) -> Column:
    """The integer a cell denotes, or NULL (ANSI rules: '1.0' and '1 234' give NULL)."""
    return F.trim(c).try_cast(dtype)


def to_int(c: Column | str, dtype: T.DataType = T.IntegerType()) -> Column:
    """Signed decimal integer with optional surrounding spaces ('007' is 7)."""
    c = _col(c)
    return _checked(c, int_value(c, dtype), dtype.simpleString())


def float_value(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """The finite number a cell denotes with a decimal comma, or NULL."""
    dotted = F.translate(c, ",", ".")
    v = F.when(dotted.rlike(NUMBER_RE), F.trim(dotted).try_cast(dtype))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def to_float(c: Column | str, dtype: T.DataType = T.DoubleType()) -> Column:
    """Finite decimal number whose separator may be a comma ('1,5' is 1.5)."""
    c = _col(c)
    return _checked(c, float_value(c, dtype), dtype.simpleString())


def decimal_value(c: Column, dtype: T.DecimalType = T.DecimalType(18, 0)) -> Column:
    """The decimal a cell denotes, rounded half away from zero, or NULL."""
    return F.when(c.rlike(NUMBER_RE), F.trim(c).try_cast(dtype))


def to_decimal(c: Column | str, dtype: T.DecimalType = T.DecimalType(18, 0)) -> Column:
    """Decimal number rounded half away from zero to the type's scale."""
    c = _col(c)
    return _checked(c, decimal_value(c, dtype), dtype.simpleString())


def datetime_value(c: Column, dtype: T.DataType = T.TimestampNTZType(),
                   pattern: str = DATE_PATTERN, regex: str | None = DATE_RE,
                   check_only: bool = False) -> Column:
    """The zone-free timestamp a cell denotes day first, or NULL.

    The wall-clock value is parsed without a time zone.  A cell that matches
    the shape but names no real date (31.02) fails the parse under ANSI
    rules; ``check_only`` parses leniently instead, for validity tests.
    """
    trimmed = F.trim(c)
    if check_only:
        parsed = F.try_to_timestamp(trimmed, F.lit(pattern))
    else:
        parsed = F.to_timestamp_ntz(trimmed, F.lit(pattern))
    if regex:
        parsed = F.when(trimmed.rlike(regex), parsed)
    if isinstance(dtype, T.DateType):
        return parsed.cast(T.DateType())
    if isinstance(dtype, T.TimestampType) or check_only:
        return parsed.cast(dtype)
    return parsed


def to_datetime(
    c: Column | str,
    dtype: T.DataType = T.TimestampNTZType(),
    pattern: str = DATE_PATTERN,
    regex: str | None = DATE_RE,
) -> Column:
    """Zone-free timestamp read day first ('15.05.2012 9:05')."""
    c = _col(c)
    return _checked(c, datetime_value(c, dtype, pattern, regex), dtype.simpleString())


def bit_value(c: Column) -> Column:
    """'true', 'false', or an integer where non-zero is true; NULL otherwise."""
    low = F.lower(F.trim(c))
    as_int = F.trim(c).try_cast(T.LongType())
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .when(as_int.isNotNull(), as_int != 0))


def to_bit(c: Column | str) -> Column:
    """'true', 'false', or an integer where non-zero is true."""
    c = _col(c)
    return _checked(c, bit_value(c), "boolean")


def text_length(field: T.StructField) -> int:
    """Declared length of a text field (``max_length`` metadata), else 255."""
    meta = field.metadata or {}
    return int(meta.get("max_length", TEXT_LENGTH))


def convert(c: Column | str, dtype: T.DataType, length: int = TEXT_LENGTH,
            date_pattern: str = DATE_PATTERN) -> Column:
    """Convert a staged text cell to ``dtype`` as the rules above describe."""
    if isinstance(dtype, T.StringType):
        return to_text(c, length)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return to_int(c, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return to_float(c, dtype)
    if isinstance(dtype, T.DecimalType):
        return to_decimal(c, dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        regex = DATE_RE if date_pattern == DATE_PATTERN else None
        return to_datetime(c, dtype, date_pattern, regex)
    if isinstance(dtype, T.BooleanType):
        return to_bit(c)
    return blank_to_null(c).cast(dtype)


def convertible(c: Column | str, dtype: T.DataType,
                date_pattern: str = DATE_PATTERN) -> Column:
    """True when ``convert`` would succeed on the cell (blank counts as valid).

    Used to quarantine bad cells before a load instead of failing it.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        v = int_value(c, dtype)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = float_value(c, dtype)
    elif isinstance(dtype, T.DecimalType):
        v = decimal_value(c, dtype)
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        regex = DATE_RE if date_pattern == DATE_PATTERN else None
        v = datetime_value(c, dtype, date_pattern, regex, check_only=True)
    elif isinstance(dtype, T.BooleanType):
        v = bit_value(c)
    else:
        v = blank_to_null(c).try_cast(dtype)
    return is_blank(c) | v.isNotNull()


def qcol(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")
