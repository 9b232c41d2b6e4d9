"""Column expressions: cell conversions and code-page decoding."""

from freightdesk.functions.codepage import decode_bytes, upper_half
from freightdesk.functions.convert import (
    DATE_PATTERN,
    TEXT_LENGTH,
    blank_to_null,
    convert,
    convertible,
    is_blank,
    norm_text,
    qcol,
    text_key,
    to_bit,
    to_datetime,
    to_decimal,
    to_float,
    to_int,
    to_text,
)

__all__ = [
    "DATE_PATTERN",
    "TEXT_LENGTH",
    "blank_to_null",
    "convert",
    "convertible",
    "decode_bytes",
    "is_blank",
    "norm_text",
    "qcol",
    "text_key",
    "to_bit",
    "to_datetime",
    "to_decimal",
    "to_float",
    "to_int",
    "to_text",
    "upper_half",
]
