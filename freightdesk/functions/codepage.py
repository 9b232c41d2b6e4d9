"""Decoding of single-byte legacy code pages inside Spark.

Spark 4 refuses ``windows-1251`` in ``decode`` and in the CSV reader unless a
legacy session flag is set.  We avoid the flag: the bytes are decoded as
ISO-8859-1, which maps every byte 0xNN to the character U+00NN, and the upper
128 characters are then translated to the code page's characters.  The whole
conversion stays a JVM expression (``decode`` + ``translate``), so it runs in
whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=None)
def upper_half(codec: str) -> tuple[str, str]:
    """Return (latin1_chars, codec_chars) for bytes 0x80..0xFF of ``codec``.

    The table is derived from Python's own codec, byte by byte; a byte the
    code page leaves undefined becomes U+FFFD.
    """
    raw = bytes(range(0x80, 0x100))
    latin = raw.decode("latin-1")
    target = "".join(bytes([b]).decode(codec, errors="replace") for b in raw)
    return latin, target


def decode_bytes(col: Column | str, encoding: str = "windows-1251") -> Column:
    """Decode a binary column written in a single-byte ``encoding``."""
    c = F.col(col) if isinstance(col, str) else col
    latin = F.decode(c, "ISO-8859-1")
    if encoding.lower().replace("_", "-") in ("iso-8859-1", "latin-1", "latin1"):
        return latin
    src, dst = upper_half(encoding)
    return F.translate(latin, src, dst)
