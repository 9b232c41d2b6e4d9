"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE cuts texts into words before it merges bytes.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


def added_tokens(tokenizer: str) -> dict[str, int]:
    """The ids of the texts that a file of the tokenizers library takes as one token wherever they stand."""
    added = json.loads(Path(tokenizer).read_text(encoding="utf-8")).get("added_tokens") or []
    if any(t.get(way) for t in added for way in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"added tokens in {tokenizer} depend on the text around them")
    return {t["content"]: t["id"] for t in added}


def merge_ranks(tokenizer: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE file of the tokenizers library, by the bytes they stand for.

    Ids must follow the order of the merges; then the encoder used here gives
    the same ids as the tokenizers library, at a fifth of its time.
    """
    model = json.loads(Path(tokenizer).read_text(encoding="utf-8"))["model"]
    # The file writes a byte as its character where that is visible, else as the next one from U+0100.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"the ids in {tokenizer} don't follow its merges")
    return {bytes(byte_of[c] for c in word): model["vocab"][word] for word in [*byte_of, *merged]}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, read where this is called. Returns (doc_id, piece, start, length,
    ids): ``start`` counts the document's ids before the piece, and ``ids``
    holds little-endian unsigned 32-bit integers. ``end_id`` closes each
    document. A document that fits is one piece; of a longer one, all pieces
    but the first are full.

    The file's added tokens, such as an end-of-text mark, keep their own ids
    where a text contains them. A null text counts as empty and still gives the closing id. Rows that
    repeat a doc_id are tokenized one by one. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(merge_ranks(tokenizer))
    added = added_tokens(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks.value, special_tokens=added)
        encode = partial(encoder.encode, allowed_special="all") if added else encoder.encode_ordinary
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.array([*encode(text.as_py()), end_id], "<u4")
                    total = len(ids)
                    start = 0
                    for number in range(-(-total // capacity)):
                        stop = total - capacity * (-(-total // capacity) - number - 1)
                        rows.append((doc, number, start, stop - start, ids[start:stop].tobytes()))
                        start = stop
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
