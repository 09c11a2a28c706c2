"""Comparing the rows of a group with each other, spread over tasks.

A group is cut into blocks of 500 rows, and each pair of blocks is a task's unit
of work, so no group is gathered whole. Only a spanning forest of the links that
are found leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W

#: Rows of a block; a task compares two blocks at a time.
BLOCK = 500


def _spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A link from each row to one row of its group, given all links as a matrix."""
    group = np.arange(len(ids))
    while True:
        lower = np.where(linked, group[None, :], len(ids)).min(1)
        lower = np.minimum(lower, group)
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    moved = np.flatnonzero(group != np.arange(len(ids)))
    return list(zip(ids[moved].tolist(), ids[group[moved]].tolist()))


def compare_blocks(rows: DataFrame, key: str, value: str, linked: Callable[[list], np.ndarray]) -> DataFrame:
    """``a, b``: spanning links among the rows (``doc_id``, ``key``, ``value``)
    of each key, for the pairs that ``linked`` confirms."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        key, F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    dealt = (
        rows.join(sizes, key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("_unit"), "doc_id", value)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            found = _spanning_links(unit["doc_id"].to_numpy(), linked(unit[value]))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.repartition("_unit").sortWithinPartitions("_unit").mapInArrow(run, "a BIGINT, b BIGINT")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit; they come one after another, but a unit may span batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["_unit"].to_numpy()
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if rest and rest[0]["_unit"][0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(cuts[-2]))
    if rest:
        yield pa.Table.from_batches(rest)


def sets_similar(percent: int) -> Callable[[pa.ChunkedArray], np.ndarray]:
    def linked(sets: pa.ChunkedArray) -> np.ndarray:
        sets = sets.combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        rows = np.repeat(np.arange(len(sizes)), sizes)
        _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        rows, column = rows[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((len(sizes), len(sizes)), np.int64)
        width = max(64, 4_000_000 // len(sizes))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (low, low + width))
            there = np.zeros((len(sizes), width), np.float32)
            there[rows[a:b], column[a:b] - low] = 1
            common += (there @ there.T).astype(np.int64)
        return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return linked


def shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                h, bounds = W.distinct(*W.shingles(W.words(part), size))
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, n), batch["family"].slice(part.first, n),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(h.view(np.int64)))],
                    ["doc_id", "family", "shingles"])
    return run
