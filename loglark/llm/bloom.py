"""A log-frequency Bloom filter: a set of hashes with their counts, rounded to
powers of two, at a few bits each.

A hash whose count reaches level ``j`` is entered with each of the levels 1 to
``j``; asking for levels until one is missing gives the rounded count back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W

BITS_PER_ENTRY = 14
PROBES = 5
#: 64-bit blocks in a segment; a segment is built by one task.
SEGMENT = 1 << 14


def level_keys(grams: np.ndarray, level: int) -> np.ndarray:
    return W.mix(grams ^ np.uint64(level * 0xA24BAED4963EE407 % 2**64))


def bit_masks(keys: np.ndarray) -> np.ndarray:
    """The bits of a block that stand for each key."""
    out = np.zeros(len(keys), np.uint64)
    for k in range(PROBES):
        out |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
    return out


def _blocks(keys: np.ndarray, grams: np.ndarray, segments: int) -> np.ndarray:
    """Which block each key uses. All levels of an n-gram lie in one segment."""
    segment = (grams >> np.uint64(32)) % np.uint64(segments)
    return segment * np.uint64(SEGMENT) + ((keys >> np.uint64(40)) % np.uint64(SEGMENT))


@dataclass
class BloomCounts:
    """The filter: 64-bit blocks, each key being a few bits of one block."""

    blocks: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The quantised count of each n-gram, zero where it isn't held."""
        levels = np.zeros(len(grams), np.int64)
        asking, level = np.arange(len(grams)), 1
        while len(asking) and level <= 64:
            keys = level_keys(grams[asking], level)
            masks = bit_masks(keys)
            there = self.blocks[_blocks(keys, grams[asking], len(self.blocks) // SEGMENT)] & masks == masks
            asking = asking[there]
            levels[asking] = level
            level += 1
        return np.where(levels > 0, 1.5 * 2.0 ** (levels - 1) - 0.5 * (levels == 1), 0.0)


def build_filter(counts: DataFrame, most_segments: int = 1 << 16) -> BloomCounts:
    """Enter all n-grams of ``counts`` (``gram, n``). Segments are made by the
    workers; the finished filter passes through the driver to be broadcast.
    Beyond ``most_segments`` it stays at that size and is more often mistaken."""
    leveled = counts.select("gram", F.floor(F.log2("n") + 1e-9).cast("int").alias("top"))
    entries = leveled.agg(F.coalesce(F.sum(F.col("top") + 1), F.lit(0))).first()[0]
    segments = min(most_segments, max(1, -(-entries * BITS_PER_ENTRY // (64 * SEGMENT))))
    segment = F.pmod(F.shiftrightunsigned("gram", 32), F.lit(segments))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            grams, tops = batch["gram"].to_numpy().view(np.uint64), batch["top"].to_numpy()
            for level in range(1, int(tops.max(initial=-1)) + 2):
                held = grams[tops + 1 >= level]
                keys = level_keys(held, level)
                at, masks = _blocks(keys, held, segments).astype(np.int64), bit_masks(keys)
                order = np.argsort(at)
                at, masks = at[order], masks[order]
                first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.zeros(0, np.int64)
                merged = np.bitwise_or.reduceat(masks, first) if len(at) else masks
                at = at[first]
                for s in np.unique(at // SEGMENT).tolist():
                    a, b = np.searchsorted(at, (s * SEGMENT, (s + 1) * SEGMENT))
                    made.setdefault(s, np.zeros(SEGMENT, np.uint64))[at[a:b] - s * SEGMENT] |= merged[a:b]
        for s, blocks in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int64()), pa.array([blocks.tobytes()], pa.binary())],
                                             ["segment", "blocks"])

    made = leveled.repartition(segment).mapInArrow(run, "segment BIGINT, blocks BINARY")
    blocks = np.zeros(segments * SEGMENT, np.uint64)
    for row in made.toLocalIterator():
        blocks[row["segment"] * SEGMENT : (row["segment"] + 1) * SEGMENT] = np.frombuffer(row["blocks"], np.uint64)
    return BloomCounts(blocks)
