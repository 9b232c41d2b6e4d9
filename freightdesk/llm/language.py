"""Language of a text by sparse logistic regression on character n-grams.

N-grams of one to three letters, spaces at word ends included, are hashed to a
fixed number of features and weighted by how few documents have them. The model
learns by follow-the-regularised-leader with an elastic-net penalty, which leaves
most weights at zero. A temperature, fitted to documents that it didn't learn
from, makes its probabilities honest.

Features are shares of a text's n-grams, so a text's score is the mean of its
n-grams' weights. It takes one look-up for each n-gram and no sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.arrays import lists

#: Features, about how many documents the model learns from, and how many of a rare language at least.
FEATURE_BITS, TRAIN_DOCS, LANGUAGE_DOCS = 16, 6_000, 200
UNKNOWN = "und"

_FEATURES = 1 << FEATURE_BITS
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Characters of a text that are handled together.
_PART = 1 << 19


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # by feature and language, document weights and temperature included
    start: np.ndarray


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything but letters made one space; at least one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = points < 128
    letter = np.where(plain, (points >= 97) & (points <= 122), True)
    if not plain.all():
        odd = np.unique(points[~plain])
        letter[np.isin(points, odd[[not chr(p).isalpha() for p in odd]])] = False
    points = np.where(letter, points, 32)
    keep = letter | np.concatenate(([True], letter[:-1]))
    return np.concatenate(([32], points[keep], [32])).astype(np.uint32)


def ngrams(points: np.ndarray) -> Iterator[np.ndarray]:
    """The features of all n-grams, for n from one to three."""
    sums = np.zeros(len(points), np.uint32)
    for n in range(3):
        sums = sums[:len(points) - n] + (points[n:] + np.uint32(n)) * _FACTORS[n]
        mixed = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        yield mixed >> np.uint32(32 - FEATURE_BITS)


def _parts(points: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts that share two characters, so that each three letters stand in one."""
    for first in range(0, max(len(points) - 2, 1), _PART):
        yield points[first:first + _PART + 2]


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features that a text has, and their shares."""
    counts = np.zeros(_FEATURES)
    for part in _parts(letters(text)):
        for grams in ngrams(part):
            counts += np.bincount(grams, minlength=_FEATURES)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / counts.sum()).astype(np.float32)


def document_counts(texts: DataFrame) -> np.ndarray:
    """How many rows of ``texts(text)`` have each feature; only the sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                has = np.zeros(_FEATURES, bool)
                for part in _parts(letters(text.as_py())):
                    for grams in ngrams(part):
                        has[grams] = True
                total += has
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["feature", "docs"])

    sums = texts.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs"))
    out = np.zeros(_FEATURES)
    for feature, docs in sums.collect():
        out[feature] = docs
    return out


def train(labelled: DataFrame, docs: int = TRAIN_DOCS) -> Model:
    """Learn the languages of ``labelled(doc_id, text, lang)``.

    Features are weighted by all of its rows; the model learns from about
    ``docs`` of them, chosen by a hash of their id, and more of languages that
    would get fewer than ``LANGUAGE_DOCS``. Rows without a text or
    language are left out. Where none is left, every text will be ``und``.
    """
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    having = document_counts(usable)
    total = usable.count()
    share = F.greatest(F.lit(docs / max(total, 1)), LANGUAGE_DOCS / F.count("*"))
    shares = usable.groupBy("lang").agg(share.alias("share"))
    # One row for each language, of which the model holds a column of weights: far less than the model itself.
    chosen = usable.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.col("share"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found, shares = zip(*(counted(t.as_py()) for t in part.column(1)))
                sizes = np.array([len(f) for f in found])
                yield pa.record_batch([part.column(0), lists(np.concatenate(found), sizes),
                                       lists(np.concatenate(shares), sizes)], ["lang", "features", "shares"])

    rows = chosen.select("lang", "text").mapInArrow(
        read, "lang string, features array<int>, shares array<float>").toArrow()
    if not len(rows):
        return Model([], np.zeros((_FEATURES, 1), np.float32), np.zeros(1))
    rarity = np.log((1 + total) / (1 + having)) + 1
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    texts = [(f.values.to_numpy(), s.values.to_numpy() * rarity[f.values.to_numpy()])
             for f, s in zip(rows["features"], rows["shares"])]
    return fit(texts, np.array([languages.index(n) for n in names]), languages, rarity)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], rarity: np.ndarray,
        turns: int = 3, rate: float = 1.0, sparse: float = 2e-3, small: float = 1e-3) -> Model:
    """Follow the regularised leader over the texts, then find the temperature on the fifth kept apart."""
    leader = np.zeros((_FEATURES + 1, len(languages)))
    squares = np.zeros_like(leader)

    def weights(at: np.ndarray) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - sparse, 0) / ((0.1 + np.sqrt(squares[at])) / rate + small)

    order = np.random.default_rng(0).permutation(len(texts))
    apart, used = order[:len(order) // 5], order[len(order) // 5:]
    for _ in range(turns):
        for text in used:
            at, values = np.append(texts[text][0], _FEATURES), np.append(texts[text][1], 0.1)
            now = weights(at)
            wrong = _softmax(values @ now)
            wrong[labels[text]] -= 1
            slope = values[:, None] * wrong
            more = squares[at] + slope ** 2
            leader[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / rate * now
            squares[at] = more
    final = weights(np.arange(_FEATURES + 1))
    scores = np.array([values @ final[at] + 0.1 * final[-1] for at, values in (texts[i] for i in apart)])
    heat = 1.0
    if len(apart):
        tried = np.geomspace(0.02, 20, 60)
        right = np.arange(len(apart)), labels[apart]
        heat = tried[np.argmax([np.log(_softmax(scores / t)[right] + 1e-12).sum() for t in tried])]
    return Model(languages, (final[:-1] * rarity[:, None] / heat).astype(np.float32), 0.1 * final[-1] / heat)


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs(doc_id, text)``.

    ``score`` is the probability of the predicted language. A null text and
    one without letters get ``und`` and score 0. Repeated rows get equal
    results. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, start = shared.value
        for batch in batches:
            scores = np.zeros((len(batch), len(start)))
            known = np.zeros(len(batch), bool)
            for row, text in enumerate(batch.column(1)):
                points = letters(text.as_py())
                known[row] = bool(languages) and (points != 32).any()
                grams = 0
                for part in _parts(points):
                    for found in ngrams(part):
                        scores[row] += np.take(weights, found, axis=0).sum(axis=0)
                        grams += len(found)
                scores[row] /= max(grams, 1)
            likely = _softmax(scores + start)
            best = likely.argmax(axis=1)
            names = [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()),
                                   pa.array(np.where(known, likely.max(axis=1), 0.0))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double")
