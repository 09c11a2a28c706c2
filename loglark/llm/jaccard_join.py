"""Groups of documents whose sets of word shingles are alike, without misses.

Two sets of sizes s and t have a Jaccard similarity of at least p only if they
differ in at most k = (1 - p) / (1 + p) * (s + t) shingles. Sets are dealt to
bands of similar size, each with its own k, and the domain of shingles is cut
into k/2 + 1 groups: in one of them the two sets differ at most once. A group is
cut into three cells, so leaving out one cell leaves two equal parts. Each set
therefore has a signature for every group and every cell left out, and any two
similar sets share at least one. Unlike random hashing, this misses nothing.

1. Documents with equal sets are settled at once and go on as one.
2. Signatures are counted; the few that several documents share are looked up
   again, once per distinct set of sharers. Those documents are compared by
   parity sketches, whose distance never exceeds that of the sets, so again no
   similar pair is lost. What remains forms small families.
3. Within a family all sets are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W
from loglark.llm.blocks import compare_blocks, sets_similar, shingle_sets
from loglark.llm.components import connected_components
from loglark.sources.scratch import checkpoint_root

CELLS = 3
#: Sizes of a band span at least this factor.
BAND_GROWTH = 1.3
#: Longest parity sketch in bits; the sketches of larger sets exclude less.
SKETCH_BITS = 1 << 14
#: A table of at most so many short rows is broadcast instead of shuffling texts.
BROADCAST_ROWS = 2_000_000

_BAND_SALT, _CELL_SALT, _SKETCH_SALT, _SUM_SALT = (np.uint64(k * 0x9E3779B97F4A7C15 % 2**64) for k in (3, 5, 7, 11))


class Bands(NamedTuple):
    """Band ``i`` joins sets of ``first[i]`` shingles or more with sets up to
    ``last[i]``; it cuts the domain into ``groups[i]``, of which similar sets
    agree (but for one difference) in more than ``spare[i]``."""

    first: np.ndarray
    last: np.ndarray
    groups: np.ndarray
    spare: np.ndarray


def size_bands(largest: int, percent: int) -> Bands:
    """The bands for sets of up to ``largest`` shingles. Bands in which only
    equal sets are similar have no groups."""
    rows, size = [], 1
    while size <= max(1, largest):
        following = max(size + 1, int(-(-size * max(BAND_GROWTH, 100 / percent) // 1)))
        partner = (following - 1) * 100 // percent
        differences = (100 - percent) * (following - 1 + partner) // (100 + percent)
        spare = differences // 16
        rows.append((size, partner, (differences // 2 + 1 + spare) if differences else 0, spare))
        size = following
    return Bands(*np.array(rows).T)


def _signatures(h: np.ndarray, bounds: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of every row in its ``band`` (below zero: it has none), and
    their boundaries.

    Parts without any shingle are alike in unrelated sets. Sets agree in more
    than ``spare`` groups, so a set with no more thin groups than that has a
    full part among those it shares, and leaves the empty ones out."""
    groups = np.where(band < 0, 0, bands.groups[band])
    first = np.concatenate(([0], np.cumsum(groups)))
    rows = np.repeat(np.arange(len(band)), np.diff(bounds))
    there = groups[rows] > 0
    rows, h = rows[there], h[there]
    salted = W.mix(h ^ (band[rows].astype(np.uint64) * _BAND_SALT))
    cell = CELLS * first[rows] + (((salted >> np.uint64(32)) * (CELLS * groups[rows]).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(CELLS * first[-1], np.uint64)
    np.add.at(sums, cell, W.mix(h ^ _CELL_SALT))
    sums = sums.reshape(-1, CELLS)
    sizes = np.bincount(cell, minlength=sums.size).reshape(-1, CELLS)
    parts, empty = sums.sum(1, keepdims=True) - sums, sizes.sum(1, keepdims=True) == sizes
    row = np.repeat(np.arange(len(band)), groups)
    thin = np.bincount(row, weights=empty.any(1), minlength=len(band))
    place = CELLS * (np.arange(first[-1]) - first[:-1][row])[:, None] + np.arange(CELLS)
    made = W.mix(parts + W.mix(place.astype(np.uint64) + (band[row].astype(np.uint64)[:, None] << np.uint64(40)) + np.uint64(1)))
    kept = ~empty | (thin > bands.spare[band])[row][:, None]
    return made[kept], np.concatenate(([0], np.cumsum(np.bincount(row, weights=kept.sum(1), minlength=len(band))))).astype(np.int64)


def set_signatures(h: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures of sets in the band of their size, then in the band below if
    its sets may be similar to them."""
    sizes = np.diff(bounds)
    bands = size_bands(int(sizes.max(initial=0)), percent)
    own = np.maximum(np.searchsorted(bands.first, sizes, "right") - 1, 0)
    yield _signatures(h, bounds, own, bands)
    yield _signatures(h, bounds, np.where((own > 0) & (sizes <= bands.last[own - 1]), own - 1, -1), bands)


def parity_sketches(h: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Each set's size and, for every bit, whether an odd number of its shingles
    fall there. Shingles that two sets share cancel out of their difference."""
    sizes = np.diff(bounds)
    bits = np.clip(2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 64, SKETCH_BITS)
    first = np.concatenate(([0], np.cumsum(bits)))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at = (W.mix(h ^ _SKETCH_SALT) & (bits[rows] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(first[rows] + at, minlength=first[-1]) & 1).astype(np.uint8)).tobytes()
    return [int(n).to_bytes(8, "little") + packed[a // 8 : b // 8] for n, a, b in zip(sizes, first, first[1:])]


def _sketches_close(percent: int) -> Callable[[pa.ChunkedArray], np.ndarray]:
    def linked(sketches: pa.ChunkedArray) -> np.ndarray:
        rows = sketches.to_pylist()
        width = min(map(len, rows)) - 8
        sizes = np.array([int.from_bytes(row[:8], "little") for row in rows])
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(row, np.uint8, offset=8).reshape(-1, width), 0) for row in rows])
        bits = np.unpackbits(folded, axis=1).astype(np.float32)
        ones = bits.sum(1)
        differences = ones[:, None] + ones[None, :] - 2 * bits @ bits.T
        return (100 + percent) * differences <= (100 - percent) * (sizes[:, None] + sizes[None, :])
    return linked


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _set_sums(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles`` and two sums that identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                h, bounds = W.distinct(*W.shingles(W.words(part), size))
                sums = []
                for salt in (np.uint64(0), _SUM_SALT):
                    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(h ^ salt))))
                    sums.append(pa.array((running[bounds[1:]] - running[bounds[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, len(bounds) - 1), pa.array(np.diff(bounds)), *sums], ["doc_id", "n_shingles", "sum_a", "sum_b"])

    return _texts(docs).mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, sum_a BIGINT, sum_b BIGINT")


def _signed(docs: DataFrame, copies: DataFrame, size: int, percent: int, sketched: bool) -> DataFrame:
    """``doc_id, signature`` and, if asked for, the set's ``sketch``, of all but the ``copies``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                h, bounds = W.distinct(*W.shingles(W.words(part), size))
                n = len(bounds) - 1
                extra = {"sketch": pa.array(parity_sketches(h, bounds), pa.binary())} if sketched else {}
                for found, borders in set_signatures(h, bounds, percent):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"].slice(part.first, n),
                        "signatures": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(found.view(np.int64))), **extra})

    more = ["sketch"] if sketched else []
    signed = _texts(docs).mapInArrow(run, "doc_id BIGINT, signatures ARRAY<BIGINT>" + ", sketch BINARY" * sketched)
    return signed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("signatures").alias("signature"), *more)


def _or_broadcast(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; ``component_id``
    is the smallest doc_id that can be reached over links between documents
    whose sets have a similarity of at least ``percent``.

    Words are runs of other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; a null text, or one without
    words, has none and is linked with nothing. Other columns are ignored, and an
    empty table gives an empty result. Rows that repeat a doc_id with another
    text should be told apart beforehand."""
    checkpoint_root(docs.sparkSession)
    sums = _set_sums(docs, shingle_words).checkpoint()
    same_set = ["n_shingles", "sum_a", "sum_b"]
    firsts = sums.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")).checkpoint()
    copies = _or_broadcast(sums.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti").select("doc_id").distinct().checkpoint())

    sharers = _signed(docs, copies, shingle_words, percent, sketched=False).groupBy("signature").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("all"))
    chosen = sharers.where("n > 1").groupBy("n", "first", "all").agg(F.min("signature").alias("signature")).select("signature").checkpoint()
    alike = _signed(docs, copies, shingle_words, percent, sketched=True).join(_or_broadcast(chosen), "signature").checkpoint()
    families = connected_components(compare_blocks(alike, "signature", "sketch", _sketches_close(percent)))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).checkpoint()

    sets = _texts(docs).join(_or_broadcast(families), "doc_id").select("doc_id", "family", "text").mapInArrow(
        shingle_sets(shingle_words), "doc_id BIGINT, family BIGINT, shingles ARRAY<BIGINT>")
    groups = connected_components(compare_blocks(sets, "family", "shingles", sets_similar(percent)))
    settled = firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("_group"))
    return sums.join(settled, same_set, "left").select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
