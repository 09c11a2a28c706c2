"""Toxic passages in documents, found by maximum-scoring segment search.

Each word carries a score: how much likelier it is in toxic documents than in
others, as log-odds under a Dirichlet prior taken from the whole vocabulary, so
that a word seen once or twice stays near zero. Words without clear evidence
score slightly below zero. A passage is a run of words whose scores add up
higher than those of any run that extends it or lies inside it; one linear scan
finds all of them. How high a passage must score follows extreme-value theory:
in ``n`` harmless words, ``K n exp(-lambda S)`` passages of score ``S`` are
expected by chance. Passages expected less than once are significant; their
evidence, summed, is calibrated into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W

#: At most about this many labelled documents are used to learn word scores.
MAX_TRAINING_ROWS = 50_000
#: Total weight of the Dirichlet prior, in documents.
PRIOR = 20.0
#: A word scores only if it is in at least this many toxic documents, and more of
#: them than any word of the vocabulary is expected to be by chance.
MIN_TOXIC_DOCS = 3
#: Score of a word without evidence.
BACKGROUND = -0.5


@dataclass
class ToxicityModel:
    """Scores of the words that have one, in order of their hashes; the
    extreme-value constants; and the two numbers of the calibration."""

    hashes: np.ndarray
    scores: np.ndarray
    decay: float
    factor: float
    offset: float
    slope: float

    def word_scores(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), BACKGROUND)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.scores[at], BACKGROUND)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of a score sequence, as (start, end, score).

    One pass keeps a list of disjoint candidates with the running total before
    and at the end of each; a new positive score is joined with the nearest
    earlier candidate that starts lower, if that one also ends lower."""
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for at, score in enumerate(scores.tolist()):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, high = at, before, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                found.append((start, at + 1, low, high))
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, high - low) for a, b, low, high in found]


def _passages(part: W.Slice, model: ToxicityModel) -> Iterator[tuple[int, W.Words, np.ndarray, list]]:
    """For each row with a significant passage: the row and its passages with
    their evidence, the log of one over the number expected by chance."""
    found = W.words(part, W.LETTER)
    scores = model.word_scores(found.hashes)
    hot = np.unique(found.rows()[scores > 0])
    for row in hot.tolist():
        a, b = found.bounds[row], found.bounds[row + 1]
        floor = np.log(model.factor * (b - a))
        spans = [(a + i, a + j, model.decay * s - floor) for i, j, s in maximal_segments(scores[a:b])]
        spans = [x for x in spans if x[2] > 0]
        if spans:
            yield row, found, scores, spans


def evidence(part: W.Slice, model: ToxicityModel) -> np.ndarray:
    """Summed evidence of each text's significant passages; zero without any."""
    out = np.zeros(len(part.bounds) - 1)
    for row, _, _, spans in _passages(part, model):
        out[row] = sum(x[2] for x in spans)
    return out


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, toxic, docs, harmless``: in how many toxic documents and in how many
    altogether each word is, and how often it occurs in the others, by slice."""
    for batch in batches:
        toxic = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        for part in W.slices(batch["text"]):
            found = W.words(part, W.LETTER)
            h, bounds = W.distinct(found.hashes, found.bounds)
            of = toxic[part.first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))]
            kinds, place = np.unique(h, return_inverse=True)
            in_harmless = found.hashes[toxic[part.first + found.rows()] == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds.view(np.int64)), *(pa.array(n.astype(np.int64)) for n in (
                    np.bincount(place, of, len(kinds)), np.bincount(place, minlength=len(kinds)),
                    np.bincount(np.searchsorted(kinds, in_harmless), minlength=len(kinds))))], ["word", "toxic", "docs", "harmless"])


def _scores(counts, toxic_docs: int, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's log-odds with a Dirichlet prior, and the log of how unlikely
    its share of toxic documents is by chance."""
    t, n = counts["toxic"].to_numpy(float), counts["docs"].to_numpy(float)
    prior = PRIOR * n / docs + 0.01
    other, other_docs = n - t, docs - toxic_docs
    odds = np.log((t + prior) / (toxic_docs + PRIOR - t)) - np.log((other + prior) / (other_docs + PRIOR - other))
    share = toxic_docs / docs
    surprise = t * np.log(t / (n * share)) + other * np.log(np.maximum(other, 1) / (n * (1 - share)))
    return odds, surprise


def _chance(scores: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """``lambda`` and ``K`` for words drawn with these shares. Lambda is the positive
    root of sum(share * exp(lambda * score)) = 1. A sum that starts anew then ever
    reaches S with a probability of at most exp(-lambda S), and as a passage starts
    with a word above zero, K is that part of the sum which such words make up."""
    low, high = 1e-6, 1.0
    value = lambda x: float(shares @ np.exp(x * scores)) - 1
    while value(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    above = scores > 0
    return low, max(1e-6, float(shares[above] @ np.exp(low * scores[above])))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, label`` 1 for toxic). Beyond about
    ``max_rows`` labelled documents, a share chosen by a hash of doc_id is used.
    Only words with clear evidence reach the driver. Without toxic or without
    harmless examples no word scores and every text gets the same probability."""
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    n = known.count()
    if n > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * max_rows / n)))
    # The labels are few by now, so no text is shuffled or stored.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(known.checkpoint()), "doc_id").select("doc_id", "text", "label")
    toxic_docs, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    none = np.zeros(0)
    share = (toxic_docs + 1) / (total + 2)
    model = ToxicityModel(none.astype(np.uint64), none, 1.0, 1.0, float(np.log(share / (1 - share))), 0.0)
    if toxic_docs in (0, total):
        return model
    counts = sample.select("text", "label").mapInArrow(
        _word_batches, "word BIGINT, toxic BIGINT, docs BIGINT, harmless BIGINT").groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "docs", "harmless"))).checkpoint()
    words_seen = counts.agg(F.sum("harmless")).first()[0] or 0
    counts = counts.where(F.col("docs") >= MIN_TOXIC_DOCS)
    rows = counts.where((F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("toxic") * total > 2 * toxic_docs * F.col("docs"))).toPandas()
    odds, surprise = _scores(rows, toxic_docs, total)
    rows = rows.assign(odds=odds)[surprise >= np.log(max(1, counts.count()))]
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model.hashes, model.scores = hashes[order], rows["odds"].to_numpy(float)[order]
    harmless = rows["harmless"].to_numpy(float)[order] + 0.5
    shares = np.append(harmless, max(1.0, words_seen - harmless.sum()))
    model.decay, model.factor = _chance(np.append(model.scores, BACKGROUND), shares / shares.sum())
    model.offset, model.slope = _calibrate(sample, model)
    return model


def _calibrate(sample: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Offset and slope of a logistic curve from evidence to probability."""
    rows = sample.select("doc_id", "text").mapInArrow(_evidence_batches(model), "doc_id BIGINT, evidence DOUBLE").join(
        sample.select("doc_id", "label"), "doc_id").select("evidence", "label").toPandas()
    x = np.log1p(rows["evidence"].to_numpy())
    y = rows["label"].to_numpy(float)
    inputs = np.stack([np.ones(len(x)), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ beta))
        weight = p * (1 - p) + 1e-9
        slope = inputs.T @ (y - p) - 1e-2 * beta
        beta += np.linalg.solve((inputs * weight[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def _evidence_batches(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [evidence(part, model) for part in W.slices(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(parts or [np.zeros(0)]))],
                                             ["doc_id", "evidence"])
    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` of every document: the probability that it is
    toxic, and its significant passages as character-free byte ranges of the
    UTF-8 text with their evidence. Null and empty texts have no passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            spans: list[list] = [[] for _ in range(len(batch))]
            for part in W.slices(batch["text"]):
                for row, found, _, marked in _passages(part, model):
                    base = part.bounds[row]
                    total[part.first + row] = sum(x[2] for x in marked)
                    spans[part.first + row] = [
                        {"start": int(found.starts[a] - base), "end": int(found.ends[b - 1] - base), "evidence": float(e)}
                        for a, b, e in marked]
            p = 1 / (1 + np.exp(-(model.offset + model.slope * np.log1p(total))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(p), pa.array(spans, _PASSAGES)], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, score DOUBLE, passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, evidence: DOUBLE>>")


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
