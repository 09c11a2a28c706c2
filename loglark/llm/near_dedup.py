"""Near-duplicate documents by MinHash.

Documents are linked when their sets of word shingles have a Jaccard similarity
of at least 0.8; every connected group keeps one document.

1. Each document's set is reduced to 100 universal-hash minima and a
   fingerprint of the whole set. Documents with equal sets are settled at once
   and go on as one.
2. The minima are cut into 25 bands. Documents that share a band are compared
   on their minima; those that agree well enough form families. Two documents
   at similarity 0.8 miss each other with a probability of about three in a
   million.
3. Within a family all sets are intersected exactly, as a matrix product, and
   only a spanning forest of the confirmed links leaves the task.

Large bands and families are cut into blocks, each pair of blocks a task's unit
of work, so no group is gathered whole. A family of ``n`` different texts costs
``n * n / 2`` comparisons, which are spread but not saved: near copies of one
text need not resemble each other, so none can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W
from loglark.llm.blocks import compare_blocks, sets_similar, shingle_sets
from loglark.llm.components import connected_components
from loglark.sources.scratch import checkpoint_root

BANDS, BAND_ROWS = 25, 4
MINIMA = BANDS * BAND_ROWS
#: Minima that two documents of a family share at least, of 100; at similarity
#: 0.8 fewer than this agree about once in a million.
AGREEING = 60
#: A table of at most so many short rows is broadcast instead of shuffling texts.
BROADCAST_ROWS = 2_000_000

_MULTIPLIERS = W.mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SALT = np.uint64(0x5851F42D4C957F2D)


def _summaries(part: W.Slice, size: int) -> tuple[np.ndarray, ...]:
    """For each text: how many distinct shingles, two sums that identify the
    set, the band keys, and the low byte of every minimum."""
    h, bounds = W.distinct(*W.shingles(W.words(part), size))
    counts = np.diff(bounds)
    minima = np.zeros((len(counts), MINIMA), np.uint32)
    sums = np.zeros((len(counts), 2), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = bounds[:-1][full]
        for k in range(MINIMA):
            minima[full, k] = np.minimum.reduceat(h * _MULTIPLIERS[k], starts) >> np.uint64(32)
        sums[full, 0] = np.add.reduceat(W.mix(h), starts)
        sums[full, 1] = np.add.reduceat(W.mix(h ^ _SALT), starts)
    bands = np.zeros((len(counts), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = W.mix(bands * np.uint64(3) + minima[:, k::BAND_ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
    return counts, sums.view(np.int64), bands.view(np.int64), (minima & 255).astype(np.uint8)


def summarise(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, sum_a, sum_b, bands, minima`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                counts, sums, bands, minima = _summaries(part, shingle_words)
                n = len(counts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, n), pa.array(counts), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                    pa.array([row.tobytes() for row in minima], pa.binary()),
                ], ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "minima"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, n_shingles BIGINT, sum_a BIGINT, sum_b BIGINT, bands ARRAY<BIGINT>, minima BINARY")


def _minima_agree(minima: pa.ChunkedArray) -> np.ndarray:
    rows = np.frombuffer(b"".join(minima.to_pylist()), np.uint8).reshape(-1, MINIMA)
    agreeing = np.zeros((len(rows), len(rows)), np.uint8)
    for column in rows.T:
        agreeing += column[:, None] == column[None, :]
    return agreeing >= AGREEING


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Words are runs of other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; a null text, or one without
    words, has none and is linked with nothing. ``component_id`` is the smallest
    doc_id that can be reached over links, and that document is kept. Rows that
    repeat a doc_id with another text should be told apart beforehand."""
    checkpoint_root(docs.sparkSession)
    summaries = summarise(docs, shingle_words).checkpoint()
    same_set = ["n_shingles", "sum_a", "sum_b"]
    firsts = summaries.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.checkpoint()
    leaders = summaries.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    bands = leaders.select("doc_id", "minima", F.explode("bands").alias("band"))
    families = connected_components(compare_blocks(bands, "band", "minima", _minima_agree))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).checkpoint()
    small = F.broadcast(families) if families.count() <= BROADCAST_ROWS else families
    sets = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        small, "doc_id").select("doc_id", "family", "text").mapInArrow(
        shingle_sets(shingle_words), "doc_id BIGINT, family BIGINT, shingles ARRAY<BIGINT>")
    links = compare_blocks(sets, "family", "shingles", sets_similar(percent))
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    settled = firsts.join(groups, "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("_group"))
    group = F.coalesce("_group", "doc_id")
    return summaries.join(settled, same_set, "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))
