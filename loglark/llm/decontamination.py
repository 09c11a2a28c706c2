"""Benchmark passages inside documents, found with the q-gram lemma.

If a document holds an item of ``m`` bytes with at most ``k`` edits, the two
share at least ``m - q + 1 - k * q`` q-grams, all on neighbouring diagonals
(text position minus item position). Each document's q-grams are looked up in
an index of the benchmark, hits are counted in overlapping diagonal bands, and
only bands that reach the bound are verified by a banded alignment.

Items of under 50 bytes get shorter q-grams, so that the bound stays above zero
and no match is missed; each gram size has an index of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W

#: Longest q-gram.
Q = 10
#: Edits allowed, as a percentage of an item's bytes.
EDIT_PERCENT = 8
#: Shorter items are no more than a word and are not searched.
MIN_ITEM_BYTES = 5
#: Benchmark text indexed at a time, at some 25 bytes of memory each; a larger
#: benchmark is searched in several passes.
INDEX_BYTES = 4_000_000


@dataclass
class ItemIndex:
    """Sorted q-gram hashes of the items with their places (``item``, ``at``),
    and a bit table of hash prefixes that rules most text positions out."""

    q: int
    ids: list
    texts: list[bytes]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    at: np.ndarray
    shift: np.uint64
    present: np.ndarray


def _gram_hashes(data: np.ndarray, q: int) -> np.ndarray:
    """Hashes of the q-grams at every position, A-Z lower-cased."""
    at = np.arange(max(0, len(data) - q + 1))
    return W.span_hashes(W.prefix_hashes(data), at, at + q)


def gram_size(item_bytes: int) -> int:
    """The longest q-gram, up to :data:`Q`, of which an item keeps at least one
    whatever the edits it is allowed."""
    return min(Q, item_bytes // (item_bytes * EDIT_PERCENT // 100 + 1))


def build_indexes(ids: list, texts: list[str]) -> list[ItemIndex]:
    """An index for each gram size that the items need."""
    sizes = [gram_size(len(text.encode())) for text in texts]
    return [_build_index(q, *zip(*[(i, text) for i, text, size in zip(ids, texts, sizes) if size == q])) for q in sorted(set(sizes))]


def _build_index(q: int, ids: list, texts: list[str]) -> ItemIndex:
    data = [W.LOWER[np.frombuffer(text.encode(), np.uint8)].tobytes() for text in texts]
    sizes = np.array([len(x) for x in data], np.int64)
    edits = sizes * EDIT_PERCENT // 100
    needed = sizes - q + 1 - edits * q
    hashes = [_gram_hashes(np.frombuffer(x, np.uint8), q) for x in data]
    item = np.repeat(np.arange(len(data), dtype=np.int32), [len(h) for h in hashes])
    at = np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes])
    flat = np.concatenate(hashes)
    order = np.argsort(flat, kind="stable")
    grams, starts = np.unique(flat[order], return_index=True)
    bits = max(16, int(len(grams) * 16).bit_length())
    present = np.zeros(1 << bits, bool)
    present[grams >> np.uint64(64 - bits)] = True
    return ItemIndex(q, ids, data, edits, needed, grams, np.append(starts, len(flat)).astype(np.int32), item[order], at[order],
                     np.uint64(64 - bits), np.packbits(present, bitorder="little"))


def _candidates(part: W.Slice, index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """``row, item, low, high``: diagonals of a band that holds enough hits."""
    h = _gram_hashes(part.data, index.q)
    prefix = h >> index.shift
    at = np.flatnonzero(index.present[prefix >> np.uint64(3)] >> (prefix & np.uint64(7)).astype(np.uint8) & 1)
    if not len(at):
        return
    gram = np.minimum(np.searchsorted(index.grams, h[at]), len(index.grams) - 1)
    known = index.grams[gram] == h[at]
    at, gram = at[known], gram[known]
    row = np.searchsorted(part.bounds, at, "right") - 1
    inside = at + index.q <= part.bounds[row + 1]
    at, gram, row = at[inside], gram[inside], row[inside]
    times = (index.starts[gram + 1] - index.starts[gram]).astype(np.int64)
    hit = np.repeat(index.starts[gram], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at, row, item = np.repeat(at, times), np.repeat(row, times), index.item[hit]
    pair = row * len(index.texts) + item
    pairs, place, counts = np.unique(pair, return_inverse=True, return_counts=True)
    enough = (counts >= index.needed[pairs % len(index.texts)])[place]
    at, row, item, pair, hit = at[enough], row[enough], item[enough], pair[enough], hit[enough]
    if not len(at):
        return
    width = 2 * index.edits[item] + 1
    longest = len(max(index.texts, key=len))
    diagonal = at - part.bounds[row] - index.at[hit] + longest
    keys, counts = np.unique(np.stack([pair, diagonal // width], axis=1), axis=0, return_counts=True)
    follows = np.zeros(len(keys), np.int64)
    next_to = (keys[1:, 0] == keys[:-1, 0]) & (keys[1:, 1] == keys[:-1, 1] + 1)
    follows[:-1][next_to] = counts[1:][next_to]
    full = counts + follows >= index.needed[keys[:, 0] % len(index.texts)]
    for pair, band in keys[full].tolist():
        row, item = divmod(pair, len(index.texts))
        width = 2 * int(index.edits[item]) + 1
        yield row, item, band * width - longest, (band + 2) * width - longest


def align(item: bytes, text: bytes, edits: int) -> tuple[int, int] | None:
    """Where in ``text`` the best match of ``item`` ends, and its edits, if at most
    ``edits``. One row of the alignment at a time, over all places in ``text``,
    which the caller has cut to the band."""
    letters = np.frombuffer(text, np.uint8)
    steps = np.arange(len(letters) + 1)
    costs = np.zeros(len(letters) + 1, np.int64)
    for k, letter in enumerate(item):
        moved = np.empty_like(costs)
        moved[0] = k + 1
        moved[1:] = np.minimum(costs[:-1] + (letters != letter), costs[1:] + 1)
        costs = np.minimum.accumulate(moved - steps) + steps
        if costs.min() > edits:
            return None
    end = int(costs.argmin())
    return end, int(costs[end])


def passages(part: W.Slice, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """``row, item, start, end, edits`` of every benchmark passage, in bytes."""
    seen: dict[tuple[int, int], int] = {}
    for row, item, low, high in _candidates(part, index):
        pattern, edits = index.texts[item], int(index.edits[item])
        base, stop = part.bounds[row], part.bounds[row + 1]
        first = max(0, low - edits)
        text = W.LOWER[part.data[base + first : min(stop, base + max(0, high + len(pattern) + edits))]].tobytes()
        exact = text.find(pattern)
        if exact >= 0:
            start, end, cost = exact, exact + len(pattern), 0
        else:
            found = align(pattern, text, edits)
            if found is None:
                continue
            end, cost = found
            back = align(pattern[::-1], text[:end][::-1], edits)
            start = end - (back[0] if back else len(pattern))
        if seen.get((row, item), -1) <= first + start:
            seen[row, item] = first + end
            yield row, item, first + start, first + end, cost


def _search(docs: DataFrame, indexes: list[ItemIndex], item_type: pa.DataType, item_sql: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                found = [(row, index.ids[item], *place) for index in indexes for row, item, *place in passages(part, index)]
                if found:
                    row, item, start, end, edits = zip(*found)
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].take(pa.array([part.first + r for r in row])),
                        pa.array(item, item_type),
                        *[pa.array([int(v) for v in values], pa.int64()) for values in (start, end, edits)],
                    ], ["doc_id", "item_id", "start", "end", "edits"])

    return docs.mapInArrow(run, f"doc_id BIGINT, item_id {item_sql}, start BIGINT, end BIGINT, edits BIGINT")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for every passage of ``docs`` that
    holds the text of a ``benchmark`` item (``item_id, text``) with at most 8%
    of its bytes edited, ignoring the case of A-Z. ``start`` and ``end`` are
    byte positions in the document's UTF-8 text.

    Documents without such a passage, null texts and items of under five bytes
    give no row. Short items also occur by chance; the length of the passage
    tells them apart. The benchmark is indexed in blocks of about ``index_bytes``,
    each of which passes over the documents once."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where(F.octet_length("text") >= MIN_ITEM_BYTES).select("item_id", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // index_bytes
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        indexes = build_indexes(rows["item_id"].to_pylist(), rows["text"].to_pylist())
        found.append(_search(texts, indexes, rows.schema.field("item_id").type, kind))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
