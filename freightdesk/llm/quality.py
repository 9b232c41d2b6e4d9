"""Document quality from labelled lines: a linear-chain conditional random field.

Each line gets features of its own and of its neighbours, and the field finds
how likely it is good, given all lines around it. A document's quality is the
mean of its lines' probabilities, each weighted by the line's length.

Only whole documents have labels, so a training document's lines all take its
label. A logistic curve, fitted to the training documents, turns the means into
probabilities for documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.arrays import hash_spans, lists, spans_of, text_runs

#: About how many labelled documents the field learns from, and the most lines that one of them may have.
TRAIN_DOCS, TRAIN_LINES = 6_000, 1_000
THRESHOLD = 0.3

_CODES = np.arange(256)
_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_KINDS = np.stack([
    (_CODES >= 97) & (_CODES <= 122),  # a-z
    (_CODES >= 65) & (_CODES <= 90),  # A-Z
    (_CODES >= 48) & (_CODES <= 57),  # digits
    np.isin(_CODES, list(b".,;:'\"-()?")),  # what prose is punctuated with
    (_CODES > 32) & (_CODES < 127) & ~np.isin(_CODES, list(b".,;:'\"-()?"))
    & ~np.array([chr(c).isalnum() for c in range(256)]),  # other signs
    _CODES >= 128,
], axis=1)


class Model(NamedTuple):
    weights: np.ndarray  # of a good line against a bad one, by feature
    changes: np.ndarray  # of a label after another
    center: np.ndarray
    scale: np.ndarray
    curve: tuple[float, float]


def line_features(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length in bytes of every line that has text, and the number of such lines in each text."""
    starts, ends = spans_of(data != 10)
    inked = np.concatenate(([0], np.cumsum(~_SPACE[data])))
    full = inked[ends] > inked[starts]
    starts, ends = starts[full], ends[full]
    lines = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros((0, 10), np.float32), ends, lines
    size = (ends - starts).astype(float)
    kinds = np.empty((len(starts), _KINDS.shape[1]))
    for k in range(_KINDS.shape[1]):
        sums = np.concatenate(([0], np.cumsum(_KINDS[:, k][data])))
        kinds[:, k] = sums[ends] - sums[starts]
    letters = kinds[:, 0] + kinds[:, 1] + kinds[:, 5]
    first, last = spans_of(~_SPACE[data])
    words = hash_spans(data, first, last)
    again = np.concatenate(([0, 0], np.cumsum(words[1:] == words[:-1])))[:len(words) + 1]
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = (high - low).astype(float)
    features = np.stack([
        np.log1p(size), kinds[:, 1] / np.maximum(kinds[:, 0] + kinds[:, 1], 1), kinds[:, 2] / size, kinds[:, 3] / size,
        kinds[:, 4] / size, letters / size, size / count, np.log1p(count),
        (again[high] - again[np.minimum(low + 1, high)]) / count, data[ends - 1] == ord("."),
    ], axis=1)
    return features.astype(np.float32), ends - starts, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and after it, zeros at a text's ends, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    firsts = (np.cumsum(lines) - lines)[lines > 0]
    before[firsts] = 0
    after[np.cumsum(lines)[lines > 0] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), features.dtype)], axis=1)


def _steps(lines: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Texts by falling number of lines, and the lines at each place, for those that have one there."""
    order = np.argsort(-lines, kind="stable")
    firsts = (np.cumsum(lines) - lines)[order]
    counts = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), "left")
    return order, [firsts[:n] + place for place, n in enumerate(counts)]


def marginals(good: np.ndarray, changes: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``good`` is each line's score as a good line. Returns how likely each line
    is good, each text's log-sum over all labelings, and how often each change
    of labels is expected, all texts together.
    """
    order, steps = _steps(lines)
    scores = np.stack([np.zeros_like(good), good], axis=1)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for before, at in zip(steps, steps[1:]):
        ahead[at] += np.logaddexp(*np.moveaxis(ahead[before[:len(at)], :, None] + changes, 1, 0))
    for before, at in zip(steps[-2::-1], steps[:0:-1]):
        behind[before[:len(at)]] = np.logaddexp(*np.moveaxis(changes + (scores[at] + behind[at])[:, None, :], 2, 0))
    totals = np.zeros(len(lines))
    if steps:
        totals[order[:len(steps[0])]] = np.logaddexp(*(ahead[steps[0]] + behind[steps[0]]).T)
    of_line = np.repeat(totals, lines)
    expected = np.zeros((2, 2))
    for before, at in zip(steps, steps[1:]):
        pairs = ahead[before[:len(at)], :, None] + changes + (scores[at] + behind[at])[:, None, :]
        expected += np.exp(pairs - of_line[at][:, None, None]).sum(axis=0)
    return np.exp(ahead[:, 1] + behind[:, 1] - of_line), totals, expected


def fit(features: np.ndarray, sizes: np.ndarray, lines: np.ndarray, labels: np.ndarray,
        turns: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Model:
    """Fit the field by gradient steps on the likelihood of texts whose lines all have the text's label."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    given = with_neighbours((features - center) / scale, lines)
    of_line = np.repeat(labels, lines).astype(float)
    stays = np.zeros((2, 2))
    np.add.at(stays, (labels, labels), np.maximum(lines - 1, 0))
    state = np.zeros(given.shape[1] + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for turn in range(1, turns + 1):
        weights, changes = state[:-4], state[-4:].reshape(2, 2)
        likely, _, expected = marginals(given @ weights, changes, lines)
        slope = np.concatenate([given.T @ (of_line - likely), (stays - expected).ravel()]) / len(lines) - decay * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state + rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    model = Model(state[:-4], state[-4:].reshape(2, 2), center, scale, (1.0, 0.0))
    return model._replace(curve=_curve(means(model, features, sizes, lines), labels))


def means(model: Model, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The length-weighted mean probability of each text's lines; 0.5 for a text without lines."""
    likely, _, _ = marginals(with_neighbours((features - model.center) / model.scale, lines) @ model.weights,
                             model.changes, lines)
    text = np.repeat(np.arange(len(lines)), lines)
    total = np.bincount(text, sizes, len(lines))
    return np.where(total > 0, np.bincount(text, sizes * likely, len(lines)) / np.maximum(total, 1), 0.5)


def probabilities(model: Model, column: pa.Array) -> np.ndarray:
    """The score of each text of a column without nulls, whose texts end with a line break."""
    runs = [means(model, *line_features(bounds, data)) for _, bounds, data in text_runs(column)]
    slope, start = model.curve
    return 1 / (1 + np.exp(-slope * (np.concatenate([np.zeros(0), *runs]) - 0.5) - start))


def _curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and start of a logistic curve through (value, label), by Newton's method."""
    given, at = np.stack([values - 0.5, np.ones_like(values)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-given @ at))
        bend = (given * (likely * (1 - likely))[:, None]).T @ given + 1e-2 * np.eye(2)
        at = at + np.linalg.solve(bend, given.T @ (labels - likely) - 1e-2 * at)
    return max(float(at[0]), 1e-3), float(at[1])


def _lines(rows: DataFrame, keep: str, kind: str) -> DataFrame:
    """(keep, features, sizes) for each text, as flat lists."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in text_runs(batch.column(1)):
                features, sizes, lines = line_features(bounds, data)
                yield pa.record_batch([batch.column(0).slice(row, len(lines)), lists(features.ravel(), lines * 10),
                                       lists(sizes.astype(np.int64), lines)], [keep, "features", "sizes"])

    return rows.mapInArrow(read, f"{keep} {kind}, features array<float>, sizes array<long>")


def train(labelled: DataFrame, docs: int = TRAIN_DOCS, lines: int = TRAIN_LINES) -> Model:
    """Learn from about ``docs`` rows of ``labelled(doc_id, text, quality)``, chosen by a hash of their id.

    Rows without a label or text and documents of more than ``lines`` lines are
    left out. With one label only, every document gets about that label's score,
    and without any, one half.
    """
    usable = labelled.where("quality IS NOT NULL AND length(text) > 0")
    share = docs / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(share, 1)))
    read = _lines(chosen.select("quality", _ended("text").alias("text")), "quality", "int")
    rows = read.where(F.size("sizes").between(1, lines)).toArrow()
    if not len(rows):
        width = with_neighbours(np.zeros((1, 10)), np.ones(1, int)).shape[1]
        return Model(np.zeros(width), np.zeros((2, 2)), np.zeros(10), np.ones(10), (1.0, 0.0))
    sizes = rows["sizes"].combine_chunks()
    return fit(rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, 10), sizes.flatten().to_numpy(),
               np.array([len(s) for s in sizes]), rows["quality"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs(doc_id, text)``; a higher score is a better text.

    A null text counts as empty, and a text without a line that has ink gets the
    score of one half good lines. Repeated rows get equal scores. Other columns are
    ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(probabilities(model, batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _ended("text")).mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            rows = pa.record_batch(columns, batch.schema.names[:-1])
            yield rows.filter(pa.array(probabilities(model, texts) >= threshold))

    return docs.select("*", _ended("text").alias("_scored")).mapInArrow(good, docs.schema)


def _ended(text: str) -> Column:
    return F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n"))
