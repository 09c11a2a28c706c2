"""Document quality by a generalised additive model with pairwise interactions.

Each text becomes a few numbers (:data:`FEATURES`). The model holds one lookup
table per feature and one per chosen pair of features, learned by cyclic
boosting: in turn, every feature's table is moved a little towards the
remaining error by a tree of at most three leaves. A score is the logistic of
the sum of the table entries of the document's bins, so scoring is a handful of
vectorised additions and every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W

FEATURES = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "symbols", "other_bytes", "line_ends",
    "distinct_words", "same_as_previous", "commonest_word", "ends_in_symbol", "bars", "upper_words", "distinct_pairs",
)
#: At most about this many labelled documents are used to fit the model.
MAX_TRAINING_ROWS = 50_000
BINS = 48
PAIR_BINS = 8
ROUNDS = 250
PAIRS = 6
RATE = 0.1

_BYTE = np.arange(256)
_KINDS = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "symbols": (_BYTE > 32) & (_BYTE < 127) & ~np.isin(_BYTE, [ord(c) for c in ".,;:?'\"()-"]) & ~(
        (_BYTE >= 48) & (_BYTE <= 57)) & ~W.LETTER,
    "other_bytes": _BYTE >= 128,
    "line_ends": _BYTE == 10,
    "bars": _BYTE == 124,
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(part: W.Slice) -> np.ndarray:
    """One row of :data:`FEATURES` per text, over the whole text. An empty text
    has zero in all of them."""
    found = W.words(part)
    n_bytes, n_words = np.diff(part.bounds), np.diff(found.bounds)
    per_byte, per_word = 1 / np.maximum(n_bytes, 1), 1 / np.maximum(n_words, 1)
    out = {"log_bytes": np.log1p(n_bytes), "log_words": np.log1p(n_words)}
    for name, kind in _KINDS.items():
        out[name] = _sums(kind[part.data], part.bounds) * per_byte
    out["word_bytes"] = _sums(found.ends - found.starts, found.bounds) * per_word
    rows, h = found.rows(), found.hashes
    repeated = np.zeros(len(h), bool)
    repeated[1:] = (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])
    out["same_as_previous"] = _sums(repeated, found.bounds) * per_word
    last = part.data[found.ends - 1]
    out["ends_in_symbol"] = _sums(_KINDS["symbols"][last], found.bounds) * per_word
    first, last = part.data[found.starts], part.data[np.maximum(found.ends - 1, found.starts)]
    middle = part.data[(found.starts + found.ends) // 2]
    out["upper_words"] = _sums(_KINDS["upper"][first] & _KINDS["upper"][middle] & ~((last >= 97) & (last <= 122)),
                               found.bounds) * per_word
    kinds, bounds = W.distinct(h, found.bounds)
    out["distinct_words"] = np.diff(bounds) * per_word
    order = np.lexsort((h, rows))
    changes = np.ones(len(h), bool)
    changes[1:] = (h[order][1:] != h[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    at = np.flatnonzero(changes)
    runs = np.diff(np.append(at, len(h)))
    top = np.zeros(len(n_words), np.int64)
    np.maximum.at(top, rows[order][at], runs)
    out["commonest_word"] = top * per_word
    pairs, pair_bounds = W.shingles(found, 2)
    out["distinct_pairs"] = np.diff(W.distinct(pairs, pair_bounds)[1]) / np.maximum(np.diff(pair_bounds), 1)
    return np.stack([out[name] for name in FEATURES], axis=1).astype(np.float32)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(part) for part in W.slices(batch["text"])]
        values = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)), np.float32)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()),
                                         pa.array(values.ravel(), pa.float32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "features"])


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every document; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _feature_batches, "doc_id BIGINT, features ARRAY<FLOAT>")


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` lists the features of each pair table."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k])]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[a], features[:, a]),
                           np.searchsorted(self.pair_edges[b], features[:, b])]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best tree of up to three leaves over ordered bins, as one value per bin."""
    out = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    low, high = 0, len(gradient)
    for _ in range(2):
        g, w = np.cumsum(gradient[low:high])[:-1], np.cumsum(weight[low:high])[:-1]
        if not len(g):
            break
        rest_g, rest_w = gradient[low:high].sum() - g, weight[low:high].sum() - w
        cut = int(np.argmax(g * _leaf(g, w) + rest_g * _leaf(rest_g, rest_w)))
        out[low : low + cut + 1] = _leaf(g[cut], w[cut])
        out[low + cut + 1 : high] = _leaf(rest_g[cut], rest_w[cut])
        if g[cut] * _leaf(g[cut], w[cut]) > rest_g[cut] * _leaf(rest_g[cut], rest_w[cut]):
            high = low + cut + 1
        else:
            low = low + cut + 1
    return out


def _pair_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a two-feature grid into four blocks, and its gain."""
    shape = gradient.shape
    g, w = np.zeros((shape[0] + 1, shape[1] + 1)), np.zeros((shape[0] + 1, shape[1] + 1))
    g[1:, 1:], w[1:, 1:] = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    best, out = -1.0, np.zeros(shape)
    for i in range(1, shape[0]):
        for j in range(1, shape[1]):
            blocks = [((slice(0, i), slice(0, j)), g[i, j], w[i, j]),
                      ((slice(0, i), slice(j, None)), g[i, -1] - g[i, j], w[i, -1] - w[i, j]),
                      ((slice(i, None), slice(0, j)), g[-1, j] - g[i, j], w[-1, j] - w[i, j]),
                      ((slice(i, None), slice(j, None)), g[-1, -1] - g[i, -1] - g[-1, j] + g[i, j],
                       w[-1, -1] - w[i, -1] - w[-1, j] + w[i, j])]
            gain = sum(x * _leaf(x, y) for _, x, y in blocks)
            if gain > best:
                best, out = gain, np.zeros(shape)
                for where, x, y in blocks:
                    out[where] = _leaf(x, y)
    return out, best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables by cyclic boosting, first single features, then the
    pairs that explain most of what is left. Without rows, or with one label
    only, the model is a constant."""
    n, width = len(features), len(FEATURES)
    share = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [], [], [], [])
    if n == 0 or labels.min() == labels.max():
        return model
    model.edges = [_edges(features[:, k], BINS) for k in range(width)]
    model.pair_edges = [_edges(features[:, k], PAIR_BINS) for k in range(width)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, features[:, k]) for k, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, features[:, k]) for k, e in enumerate(model.pair_edges)]
    total = np.full(n, model.intercept)

    def rest():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            error, weight = rest()
            move = RATE * _step(np.bincount(bins[k], error, len(table)), np.bincount(bins[k], weight, len(table)))
            table += move
            total += move[bins[k]]

    def grid(a: int, b: int):
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        cell = coarse[a] * shape[1] + coarse[b]
        error, weight = rest()
        return [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (error, weight)]

    gains = {(a, b): _pair_step(*grid(a, b))[1] for a in range(width) for b in range(a)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros([len(model.pair_edges[k]) + 1 for k in pair]) for pair in model.pairs]
    for _ in range(ROUNDS // 10):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            move = RATE * _pair_step(*grid(a, b))[0]
            table += move
            total += move[coarse[a], coarse[b]]
    return model


def train(features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on ``labels`` (``doc_id, label`` 0 or 1). Beyond about ``max_rows``
    labelled documents, a share of them chosen by a hash of doc_id is used.
    Null labels are left out; of several labels of a document the largest counts."""
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    n = known.count()
    if n > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * max_rows / n)))
    rows = features.join(known, "doc_id").orderBy("doc_id").toPandas()
    values = np.array(rows["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return fit(values, rows["label"].to_numpy(float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every document, the score being the probability of
    label 1."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(values), pa.float64())],
                                             ["doc_id", "score"])

    return features.mapInArrow(scored, "doc_id BIGINT, score DOUBLE")
