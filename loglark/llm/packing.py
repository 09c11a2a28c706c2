"""Packing tokenised documents into training sequences of a fixed capacity.

Documents are tokenised once; only those longer than a sequence are cut. The
packing is then planned on the histogram of lengths, which has at most
``capacity`` rows however many documents there are: lengths above a third of
the capacity are matched greedily, at most two to a sequence, and shorter ones
go where they leave the smallest gap. The plan says, for the n-th piece of each
length, its sequence and offset, so every piece finds its place independently.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CAPACITY = 2048
#: The vocabulary's end-of-text marker; its id follows those of the ordinary tokens.
SPECIAL_TOKEN = "<|endoftext|>"
END_ID = 0
#: Pieces per numbering group: the longest run of rows that one task numbers.
GROUP_ROWS = 100_000

# How byte-level BPE vocabularies of this family split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)})


def token_ids(text: str, ranks_path: str) -> bytes:
    """The text's token ids as little-endian 32-bit bytes."""
    return _encoding(ranks_path).encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def _pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, but for the first."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity or capacity
    return [(0, first), *[(at, capacity) for at in range(first, length, capacity)]]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of every document
    (null text: empty) and a final ``end_id``, as little-endian 32-bit bytes,
    cut only where longer than ``capacity``. ``ranks_path`` is a byte-level BPE
    vocabulary, one base64 token and its rank a line, at that path on every
    worker; a text that holds the end-of-text marker has its id there."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [(i, k, start, n, ids[4 * start : 4 * (start + n)])
                        for i, ids in enumerate(token_ids(text or "", ranks_path) + end for text in part["text"].to_pylist())
                        for k, (start, n) in enumerate(_pieces_of(len(ids) // 4, capacity))]
                of, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(of, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go. Rows of (length, first, sequence,
    per_sequence, offset): from the ``first``-th piece of that length on, they
    fill sequences from ``sequence`` on, ``per_sequence`` in each, from
    ``offset`` on."""
    left = {n: c for n, c in counts.items() if c > 0}
    placed = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, how many)
    used = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            mate = next((m for m in large if m <= capacity - length and left[m] > (m == length)), None)
            many = left[length] if mate is None else min(left[length], left[mate]) if mate != length else left[length] // 2
            put(length, many, used, 1, 0)
            if mate is not None:
                put(mate, many, used, 1, length)
            gaps[capacity - length - (mate or 0)].append((used, many))
            used += many
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for gap in sorted(g for g in gaps if g >= length):
            while gaps[gap] and left[length]:
                first, many = gaps[gap].pop()
                each = gap // length
                full = min(many, left[length] // each)
                if full:
                    put(length, full * each, first, each, capacity - gap)
                    gaps[gap - each * length].append((first, full))
                if full < many:
                    some = min(left[length], each)
                    if some:
                        put(length, some, first + full, some, capacity - gap)
                        gaps[gap - some * length].append((first + full, 1))
                    if many > full + (some > 0):
                        gaps[gap].append((first + full + (some > 0), many - full - (some > 0)))
            if not left[length]:
                break
        if left[length]:
            each = capacity // length
            full, some = divmod(left[length], each)
            if full:
                put(length, full * each, used, each, 0)
                gaps[capacity - each * length].append((used, full))
            if some:
                put(length, some, used + full, some, 0)
                gaps[capacity - some * length].append((used + full, 1))
            used += full + (some > 0)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) and each one's ``sequence_id``
    and ``offset``. Read from a stored table: pieces are passed over twice.

    Pieces of a length are numbered in groups by a hash of the document, so a
    very common length is shared between tasks."""
    groups = max(1, pieces.count() // GROUP_ROWS)
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    places = plan({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = keyed.withColumn("_in_group", F.row_number().over(inside) - 1).join(starts, ["length", "_group"]).withColumn(
        "_rank", F.col("_before") + F.col("_in_group")).select(*pieces.columns, "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            row = places[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            nth = rank - row[:, 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id BIGINT, offset BIGINT")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces' ids joined to whole sequences;
    each holds at most the capacity, so no group is large."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_parts"))
    joined = F.aggregate("_parts", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
