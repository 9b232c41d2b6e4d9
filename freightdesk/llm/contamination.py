"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words at some places of a short window and ignores the rest,
so a changed word at an ignored place does no harm. Test and training texts are
joined on their seeds' hashes. Around each hit, the words of both are then laid
side by side and counted.

Training texts have far more seeds than a benchmark. A bit table of fixed size
that the benchmark's seeds fill goes to every executor, and only seeds whose
bits are set take part in the join. More benchmark items fill the table further,
which lets more seeds through and loses none.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.arrays import hash_spans, lists, mix, spans_of, text_runs
from freightdesk.session import materialize

#: Words that are compared around a hit, and the share of them that must agree.
WINDOW_WORDS, SIMILARITY = 12, 0.8
#: Places within a window that a seed reads. One or the other is left whole by any two changed words in twelve.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: The places for shorter windows: any one of five may have changed.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Items of fewer words count as copied only by a text that has no other words.
LEAST_WORDS = 5
#: The size of the bit table: 2 MB.
TABLE_BITS = 24

#: What a character does: separate words, continue one, be one itself, or belong to one such before it.
_BORDER, _LETTER, _WHOLE, _SIGN = range(4)
_ASCII = np.array([_LETTER if b < 128 and chr(b).isalnum() else _BORDER for b in range(256)], np.int8)
#: Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, Chinese and Japanese.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x2E80, 0x312F),
             (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
             (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                 similarity: float = SIMILARITY) -> DataFrame:
    """Passages that ``docs(doc_id, text)`` share with ``benchmark(item_id, text)``.

    Returns one row (doc_id, item_id, start_word, words, matching) for each
    document and item: the place of the best passage in the document, its length
    in words and how many agree. ``words`` is ``window``, or all words of a
    shorter item, and at least ``similarity`` of them agree in place.

    Words are runs of letters and digits, regardless of case. In scripts that
    put no spaces between words, each letter is a word. Null and empty
    texts match nothing. Items of fewer than five words are everyday phrases, so
    only texts that consist of just these words match them. Repeated rows
    and ties count once, with the first place. Other columns are ignored.

    The seeds find every passage of up to 12 words that is at least 0.8 similar.
    Longer windows and lower similarities are refused, as they would miss some.
    """
    if window > WINDOW_WORDS or similarity < SIMILARITY:
        raise ValueError(f"seeds find all passages of up to {WINDOW_WORDS} words and a similarity of {SIMILARITY} or more")
    _characters()  # found once here, it travels with the functions to every task
    items = materialize(_words(benchmark, "item_id").where(F.size("words") > 0))
    seeds = materialize(items.mapInArrow(_item_seeds(window), "seed long, item_id long, place int"))
    table = _bit_table(seeds)
    found = materialize(_texts(docs, "doc_id").mapInArrow(
        _searched(docs.sparkSession.sparkContext.broadcast(table), window),
        "doc_id long, first_word long, words array<long>, seeds array<long>, places array<int>"
    ).withColumn("part", F.xxhash64("doc_id", "first_word")))
    hits = found.select("part", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "part", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    aligned = hits.join(seeds, "seed").select("part", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = aligned.join(found.select("part", "doc_id", "first_word", "words"), "part").join(
        items.withColumnRenamed("words", "item_words"), "item_id")
    counted = pairs.select("doc_id", "item_id", "first_word", "shift", "words", "item_words").mapInPandas(
        _compared(window, similarity), "doc_id long, item_id long, start_word long, words int, matching int")
    best = F.max(F.struct("matching", (-F.col("start_word")).alias("back"), "words"))
    return counted.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.words", "best.matching")


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.length("text") > 0).select(
        F.col(key).cast("long"), F.concat(F.lower("text"), F.lit("\n")).alias("text"))


def _words(rows: DataFrame, key: str) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, sizes, _ in hashed_words(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(row, len(sizes)), lists(words.view(np.int64), sizes)],
                                      [key, "words"])

    return _texts(rows, key).mapInArrow(hashed, f"{key} long, words array<long>").distinct()


#: What ``_characters`` found. A cached function would travel to executors by name, and so need the package there.
_known: list[np.ndarray] = []


def _characters() -> np.ndarray:
    """What each character up to U+3FFFF does; those after it are no letters."""
    if _known:
        return _known[0]
    kinds = np.zeros(0x40000, np.int8)
    for code in range(128, len(kinds)):
        category = unicodedata.category(chr(code))
        if category[0] in "LN" or category in ("Mn", "Mc") and not 0xFE00 <= code <= 0xFE0F:
            kinds[code] = _LETTER
    for first, last in _UNSPACED:
        for code in range(first, last + 1):
            if kinds[code]:
                kinds[code] = {"L": _WHOLE, "M": _SIGN}.get(unicodedata.category(chr(code))[0], _LETTER)
    _known.append(kinds)
    return kinds


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start and end."""
    kinds = _ASCII[data]
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return spans_of(kinds > 0)
    lengths = 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0)
    codes = data[leads].astype(np.int64) & (0x7F >> lengths)
    for step in (1, 2, 3):
        more = lengths > step
        codes[more] = codes[more] << 6 | data[np.minimum(leads[more] + step, len(data) - 1)] & 0x3F
    found = _characters()[np.minimum(codes, 0x3FFFF)]
    for step in range(4):
        more = lengths > step
        kinds[np.minimum(leads[more] + step, len(data) - 1)] = found[more]
    starts, ends = spans_of(kinds > 0)
    whole = found >= _WHOLE
    if whole.any():
        after = (leads + lengths)[whole]
        after = after[after < len(data)]
        cuts = np.union1d(leads[found == _WHOLE], after[kinds[after] == _LETTER])
        cuts = cuts[(cuts > 0) & (kinds[cuts - 1] > 0)]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, words of each text, where each text's words begin), run by run."""
    for row, bounds, data in text_runs(column):
        starts, ends = word_spans(data)
        edges = np.searchsorted(starts, bounds)
        yield row, hash_spans(data, starts, ends), np.diff(edges), edges[:-1]


def seeds_of(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed at each place where the mask fits into the words."""
    count = max(0, len(words) - mask[-1])
    out = np.full(count, len(mask) + mask[-1], np.uint64)
    for turn, place in enumerate(mask):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[place:place + count] * np.uint64(2 * turn + 1)
    return mix(out)


def masks_for(words: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find every allowed change in a window of so many words."""
    if words < LEAST_WORDS:
        return (tuple(range(words)),)
    return MASKS if words >= WINDOW_WORDS else SHORT_MASKS


def _item_seeds(window: int) -> object:
    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                for mask in masks_for(min(window, len(words))):
                    seeds = seeds_of(words.values.to_numpy().view(np.uint64), mask)
                    yield pa.record_batch([pa.array(seeds.view(np.int64)), pa.array([item] * len(seeds), pa.int64()),
                                           pa.array(np.arange(len(seeds), dtype=np.int32))], ["seed", "item_id", "place"])

    return seeded


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """The table's 64-bit words; however many seeds there are, no more rows than those reach the driver."""
    probes = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND((1 << TABLE_BITS) - 1) for s in (0, TABLE_BITS)]))
    words = seeds.select(probes.alias("bit")).select(
        F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bits")).collect():
        table[word] = bits & (1 << 64) - 1
    return table


def _set(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    out = np.ones(len(seeds), bool)
    for shift in (0, TABLE_BITS):
        bit = (seeds >> np.uint64(shift)) & np.uint64((1 << TABLE_BITS) - 1)
        out &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return out


def _searched(table: object, window: int) -> object:
    """The function that finds stretches of words around seeds whose bits are set."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first_word", "words", "seeds", "places"]
        for batch in batches:
            for row, words, sizes, firsts in hashed_words(batch.column(1)):
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                found = []
                for mask in MASKS + SHORT_MASKS:
                    seeds = seeds_of(words, mask)
                    at = np.flatnonzero(_set(table.value, seeds))
                    at = at[text_of[at] == text_of[at + mask[-1]]]
                    found.append((at, seeds[at]))
                for count in range(1, LEAST_WORDS):
                    at = firsts[sizes == count]
                    whole = words[(at[:, None] + np.arange(count)).ravel()]
                    seeds = seeds_of(whole, tuple(range(count)))[::count]
                    known = _set(table.value, seeds)
                    found.append((at[known], seeds[known]))
                at, seeds = (np.concatenate(x) for x in zip(*found))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                new = (np.diff(at, prepend=-1) > window) | (np.diff(text_of[at], prepend=-1) > 0)
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(at))
                text = text_of[at[begins]]
                low = np.maximum(at[begins] - window, firsts[text])
                high = np.minimum(at[ends - 1] + 2 * window, firsts[text] + sizes[text])
                stretches = np.concatenate([words[a:b] for a, b in zip(low, high)])
                places = (at - np.repeat(low, ends - begins)).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(text + row)), pa.array(low - firsts[text]),
                    lists(stretches.view(np.int64), high - low), lists(seeds.view(np.int64), ends - begins),
                    lists(places, ends - begins)], names)

    return search


def best_window(words: np.ndarray, item: np.ndarray, shift: int, window: int) -> tuple[int, int, int]:
    """(place in ``words``, length, matching words) of the best window of an item laid at ``shift``."""
    size = min(window, len(item))
    same = np.zeros(len(item) + 1, np.int64)
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    same[low + 1:high + 1] = words[low + shift:high + shift] == item[low:high]
    sums = np.cumsum(same)
    matching = sums[size:] - sums[:-size]
    at = int(np.argmax(matching))
    return at + shift, size, int(matching[at])


def _compared(window: int, similarity: float) -> object:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, item, first, shift, words, other in batch.itertuples(index=False):
                at, size, matching = best_window(np.asarray(words), np.asarray(other), shift, window)
                if matching >= similarity * size:
                    rows.append((doc, item, max(0, first + at), size, matching))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "words", "matching"])

    return compare


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    row = F.xxhash64("doc_id", "text")  # ids can be null or repeat
    found = contaminated(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, row == F.col("_found"), "left_anti")
