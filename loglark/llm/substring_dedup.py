"""Removing passages that repeat across or within documents, byte for byte.

A byte is removed when it lies in a string of :data:`WINDOW` bytes that also
starts earlier: in a document with a smaller doc_id, or earlier in the same one.

1. Every window is represented by an anchor, the 32-byte gram in it with the
   smallest hash, so equal windows have equal anchors at equal places. Anchors
   are counted over all documents; only windows whose anchor occurs again can
   repeat. A Bloom filter tells workers which those are; where the repeated
   anchors outgrow it, they are joined and each text comes with its own.
2. The documents are taken in shards. Over a shard's possible repeats a suffix
   array is built by Larsson-Sadakane refinement, and common prefixes after
   Kasai show which windows are equal. Of equal windows the first survives.
3. The shards' surviving windows meet by anchor. Each shard's are sorted, and
   binary search finds the earliest equal one. Windows of a very frequent anchor
   meet by the hash of the whole window instead, so that a phrase in a large part
   of all documents doesn't bring them into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W
from loglark.llm.bloom import BITS_PER_ENTRY, SEGMENT, build_filter
from loglark.sources.scratch import checkpoint_root

WINDOW = 100
GRAM = 32
REACH = WINDOW - GRAM + 1
SHARD_BYTES = 1 << 20
#: A filter of repeated anchors has at most so many segments of 128 KB.
FILTER_SEGMENTS = 512
#: Up to this many removed spans in all, at some 40 bytes each, are broadcast.
BROADCAST_SPANS = 1_000_000
#: Bytes of surviving text that a merging task compares at a time.
MERGE_BYTES = 2 << 20
#: Anchors that occur at least so often don't gather their windows.
FREQUENT = 1 << 14


def _window_starts(bounds: np.ndarray) -> np.ndarray:
    """All positions where a window fits into its row."""
    counts = np.maximum(0, np.diff(bounds) - WINDOW + 1)
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)


def _anchors(part: W.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, anchor, hashes``: each window, the place of its anchor, and the
    hashes of the grams at all places. Of equal hashes the leftmost counts."""
    starts = _window_starts(part.bounds)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    places = np.arange(len(part.data) - GRAM + 1)
    hashes = W.span_hashes(W.prefix_hashes(part.data, exact=True), places, places + GRAM)
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    padded = np.full((len(keys) // REACH + 2) * REACH, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(-1, REACH)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[starts], ahead[starts + REACH - 1])
    return starts, (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch["text"], SHARD_BYTES):
            _, anchor, hashes = _anchors(part)
            grams, counts = np.unique(hashes[np.unique(anchor)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of consecutive integers begins, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(np.diff(values) != 1) + 1, [len(values)])) if len(values) else np.zeros(1, np.int64)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that share at least half of ``depth`` bytes with another, in
    the order of their first ``depth`` bytes or more. Groups of equal prefixes
    are refined by the rank of the suffix that follows the prefix; a suffix that
    is alone in its group is never looked at again."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + len(data)]
    order = np.argsort(keys)
    known, ranks = 8, np.zeros(len(data) + 2 * depth, np.int64)
    keys = keys[order]
    base = np.zeros(len(order), np.int64)
    while True:
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        at = np.flatnonzero(first)
        sizes = np.diff(np.append(at, len(keys)))
        new = np.repeat(at, sizes)
        group = np.flatnonzero(np.append(True, base[1:] != base[:-1]))[: len(base)] if len(base) else at
        offset = np.repeat(group, np.diff(np.append(group, len(base))))
        ranks[order] = base + new - offset + 1
        if known >= depth:
            return order
        tied = np.repeat(sizes > 1, sizes)
        order = order[tied]
        keys = (ranks[order].astype(np.uint64) << np.uint64(32)) | ranks[order + known].astype(np.uint64)
        moved = np.argsort(keys)
        order, keys = order[moved], keys[moved]
        base = ranks[order] - 1
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix of ``order`` shares with the
    one before it. Taken in text order, a suffix whose neighbour moves along
    with it shares one byte less than the suffix before, so bytes are compared
    only where the neighbour changes."""
    out = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return out
    by_place = np.argsort(order[1:]) + 1
    here, there = order[by_place], order[by_place - 1]
    last = np.append((np.diff(here) != 1) | (np.diff(there) != 1), True)
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    ends = np.flatnonzero(last)
    tail = np.empty(len(ends), np.int64)
    for low in range(0, len(ends), 50_000):
        rows = ends[low : low + 50_000]
        span = np.arange(depth)
        differs = padded[here[rows][:, None] + span] != padded[there[rows][:, None] + span]
        tail[low : low + 50_000] = np.where(differs.any(1), differs.argmax(1), depth)
    index = np.arange(len(here))
    end = np.repeat(ends, np.diff(np.append(-1, ends)))
    shared = end - index + np.repeat(tail, np.diff(np.append(-1, ends)))
    stop = np.where(padded[here] != padded[there], index, len(here) + depth)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    out[by_place] = np.minimum(depth, np.where(stop <= end, stop - index, shared))
    return out


def _repeats_in_shard(part: W.Slice, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the windows ``starts`` also start earlier in the shard."""
    cuts = _runs(starts)
    runs = starts[cuts[:-1]]
    lengths = np.diff(cuts) + WINDOW - 1
    moved = np.cumsum(lengths) - lengths
    text = np.concatenate([part.data[a : a + n] for a, n in zip(runs.tolist(), lengths.tolist())])
    shift = np.repeat(moved - runs, np.diff(cuts))
    window = np.full(len(text), -1)
    window[starts + shift] = np.arange(len(starts))
    order = suffix_order(text, WINDOW)
    order = order[window[order] >= 0]
    if not len(order):
        return np.zeros(len(starts), bool)
    equal = common_prefixes(text, order, WINDOW) >= WINDOW
    rows = np.searchsorted(part.bounds, starts, "right") - 1
    place = (np.argsort(np.argsort(ids, kind="stable"))[rows] << 40) + starts - part.bounds[rows]
    found = window[order]
    group = np.flatnonzero(~equal)
    first = np.minimum.reduceat(place[found], group)
    out = np.zeros(len(starts), bool)
    out[found] = place[found] > np.repeat(first, np.diff(np.append(group, len(found))))
    return out


_NAMES = ["gram", "doc_id", "start", "length", "bytes"]


def _anchor_levels(part: W.Slice, anchors: pa.Array | pa.ChunkedArray | None, repeated, grams: np.ndarray) -> np.ndarray:
    """1 for each repeated anchor, 2 for a frequent one, else 0: from the filter,
    or from what was joined to the texts."""
    if repeated:
        return repeated.value.counts(grams)
    listed = anchors.slice(part.first, len(part.bounds) - 1).flatten()
    known, first = np.unique(listed.field("gram").to_numpy(), return_index=True)
    if not len(known):
        return np.zeros(len(grams))
    at = np.minimum(np.searchsorted(known, grams.view(np.int64)), len(known) - 1)
    return np.where(known[at] == grams.view(np.int64), listed.field("n").to_numpy()[first][at], 0)


def _shard_batches(repeated):
    """Rows without ``bytes`` are spans to remove. The others are surviving
    windows: the text of those of one anchor, or, of a frequent anchor, single
    ones by their hash (``gram``) with the anchor's hash as ``bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = None if repeated else batch["anchors"]
            for part in W.slices(batch["text"], SHARD_BYTES):
                starts, anchor, hashes = _anchors(part)
                places, which = np.unique(anchor, return_inverse=True)
                level = _anchor_levels(part, listed, repeated, hashes[places])[which] if len(places) else np.zeros(0)
                again = level > 0
                starts, anchor, frequent = starts[again], anchor[again], level[again] > 1
                if not len(starts):
                    continue
                ids = batch["doc_id"].slice(part.first, len(part.bounds) - 1).to_numpy()
                gone = _repeats_in_shard(part, ids, starts)
                single = ~gone & frequent
                if single.any():
                    yield _single_windows(part, ids, starts[single], hashes[anchor[single]])
                for marked, survive in ((gone, False), (~gone & ~frequent, True)):
                    s, a = starts[marked], anchor[marked]
                    if not len(s):
                        continue
                    rows = np.searchsorted(part.bounds, s, "right") - 1
                    cut = np.append(True, (np.diff(s) != 1) | (np.diff(rows) != 0) | (survive & (np.diff(a) != 0)))
                    at = np.flatnonzero(cut)
                    first, length = s[at], np.diff(np.append(at, len(s))) + WINDOW - 1
                    row = rows[at]
                    kept = [part.data[x : x + n].tobytes() for x, n in zip(first.tolist(), length.tolist())] if survive else None
                    yield pa.RecordBatch.from_arrays([
                        pa.array(hashes[a[at]].view(np.int64)), pa.array(ids[row]), pa.array(first - part.bounds[row]),
                        pa.array(length), pa.array(kept, pa.binary()) if survive else pa.nulls(len(at), pa.binary())], _NAMES)
    return run


def _single_windows(part: W.Slice, ids: np.ndarray, starts: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
    n, rows = len(starts), np.searchsorted(part.bounds, starts, "right") - 1
    windows = W.span_hashes(W.prefix_hashes(part.data, exact=True), starts, starts + WINDOW)
    offsets = pa.py_buffer(np.arange(0, 8 * n + 1, 8, dtype=np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(windows.view(np.int64)), pa.array(ids[rows]), pa.array(starts - part.bounds[rows]), pa.array(np.full(n, WINDOW)),
        pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(np.ascontiguousarray(anchors))])], _NAMES)


def _later_windows(rows: pa.RecordBatch, before: tuple | None) -> tuple[pa.RecordBatch, tuple]:
    """Single windows that equal the one before them, which starts earlier.
    ``before`` is the last window of the previous rows; that of these is returned."""
    keys = [rows["gram"].to_numpy(), np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.int64)]
    same = np.ones(len(rows), bool)
    for k, key in enumerate(keys):
        same[1:] &= key[1:] == key[:-1]
        same[0] &= before is not None and before[k] == key[0]
    return rows.select(["doc_id", "start", "length"]).filter(pa.array(same)), tuple(key[-1] for key in keys)


def _merge(rows: pa.Table) -> pa.RecordBatch:
    """Spans to remove among the surviving windows of complete anchors."""
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    lengths = rows["length"].to_numpy()
    bounds = np.append(0, np.cumsum(lengths))
    starts = _window_starts(bounds)
    row = np.searchsorted(bounds, starts, "right") - 1
    hashes = W.span_hashes(W.prefix_hashes(data, exact=True), starts, starts + WINDOW)
    at = rows["start"].to_numpy()[row] + starts - bounds[row]
    ids = rows["doc_id"].to_numpy()
    order = np.lexsort((at, ids[row], hashes))
    earliest = np.searchsorted(hashes[order], hashes, "left")
    gone = order[earliest] != np.arange(len(starts))
    s, r = starts[gone], row[gone]
    first = np.flatnonzero(np.append(True, (np.diff(s) != 1) | (np.diff(r) != 0))) if len(s) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[r[first]]), pa.array(at[gone][first]), pa.array(np.diff(np.append(first, len(s))) + WINDOW - 1)],
        ["doc_id", "start", "length"])


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor or window; anchors are merged in pieces of whole ones."""
    waiting: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        spans = batch.filter(pc.is_null(batch["bytes"]))
        yield spans.select(["doc_id", "start", "length"])
        batch = batch.filter(pc.is_valid(batch["bytes"]))
        alone = pc.less(pc.binary_length(batch["bytes"]), WINDOW)
        single, batch = batch.filter(alone), batch.filter(pc.invert(alone))
        if len(single):
            later, last = _later_windows(single, last)
            yield later
        if not len(batch):
            continue
        waiting.append(batch)
        size += batch.nbytes
        if size >= MERGE_BYTES:
            grams = batch["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            if whole:
                yield _merge(pa.Table.from_batches([*waiting[:-1], batch.slice(0, whole)]))
                waiting = [batch.slice(whole)]
                size = waiting[0].nbytes
    if waiting:
        yield _merge(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of the documents that lose bytes: the separate ranges
    to remove, in order, as (``start``, ``length``) in UTF-8 bytes."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    counts = docs.select("text").mapInArrow(_anchor_batches, "gram BIGINT, n BIGINT").groupBy("gram").agg(F.sum("n").alias("n"))
    level = F.when(F.col("n") >= FREQUENT, 2).otherwise(1).cast("bigint")
    again = counts.where("n > 1").select("gram", level.alias("n")).checkpoint()
    if again.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * BITS_PER_ENTRY <= FILTER_SEGMENTS * SEGMENT * 64:
        repeated = spark.sparkContext.broadcast(build_filter(again))
    else:
        repeated, docs = None, _with_repeated_anchors(docs, again)
    survivors = docs.mapInArrow(_shard_batches(repeated), "gram BIGINT, doc_id BIGINT, start BIGINT, length BIGINT, bytes BINARY")
    spans = survivors.repartition("gram").sortWithinPartitions("gram", "bytes", "doc_id", "start").mapInArrow(
        _merge_batches, "doc_id BIGINT, start BIGINT, length BIGINT")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans")).mapInArrow(
        _joined_batches, "doc_id BIGINT, spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>")


def _with_repeated_anchors(docs: DataFrame, again: DataFrame) -> DataFrame:
    """``docs`` with the repeated ones of their ``anchors`` (``gram, n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"], SHARD_BYTES):
                _, anchor, hashes = _anchors(part)
                places = np.unique(anchor)
                rows = pa.array(part.first + np.searchsorted(part.bounds, places, "right") - 1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), pa.array(hashes[places].view(np.int64))], ["doc_id", "gram"])

    own = docs.mapInArrow(run, "doc_id BIGINT, gram BIGINT").distinct().join(again, "gram")
    return docs.join(own.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "n")).alias("anchors")), "doc_id")


def _joined(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one."""
    out: list[dict] = []
    for start, length in sorted((s["start"], s["length"]) for s in spans):
        if out and start <= out[-1]["start"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["length"], start + length - out[-1]["start"])
        else:
            out.append({"start": start, "length": length})
    return out


def _joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = [_joined(spans) for spans in batch["spans"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(joined, _SPANS)], ["doc_id", "spans"])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _remove(text: bytes, spans: list[dict]) -> bytes:
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["start"] + span["length"]
    return b"".join([*kept, text[at:]])


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            texts = [(text or "").encode() for text in part["text"].to_pylist()]
            spans = [s or [] for s in part["spans"].to_pylist()]
            left, runs = [_remove(t, s) for t, s in zip(texts, spans)], [len(s) for s in spans]
            sizes = np.array([len(t) for t in texts])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(sizes), pa.array(sizes - [len(x) for x in left]), pa.array(runs, pa.int64()),
                pa.array(left, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document: ``kept``
    holds the bytes that stay, ``n_spans`` counts the runs taken out.

    Null texts count as empty. Texts shorter than a window stay whole. A removed
    run may begin or end inside a character, so ``kept`` is bytes. Doc_ids must
    be unique; rows with a null doc_id stay whole."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts.where("doc_id IS NOT NULL")).checkpoint()
    total = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    few = F.broadcast(spans) if total <= BROADCAST_SPANS else spans
    return texts.join(few, "doc_id", "left").mapInArrow(
        _kept_batches, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY")
