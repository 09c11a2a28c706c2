"""Scoring texts with a bigram language model held in a log-frequency Bloom filter.

The probability of a word after another is

    (count(pair) + m * p(word)) / (count(previous) + m),   m = 4 * count(previous) ** 0.85,
    p(word) = (count(word) + 1) / (tokens + 1 * (distinct tokens + 1)).

Counts of words are exact. Those of pairs are rounded to powers of two: a pair is
entered into a Bloom filter with each power that its count reaches, and asking for
power after power until one is missing gives the rounded count back.

All words and pairs of the training texts are used. What every worker holds has a
bounded size however large the corpus: the counts of common words, and a filter of
the frequent pairs. All other counts stay in segments, by hash, in a stored table.
Texts are scored in slices of some megabytes. A slice sends each segment the hashes
that it asks for, in one packet, and gets their counts back in the same order.

Words are runs of other than ASCII white space with A-Z lower-cased, known by
64-bit hashes, and every text ends with an end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.llm import words as W
from loglark.llm.bloom import BITS_PER_ENTRY, bit_masks, level_keys
from loglark.sources.scratch import checkpoint_root, scratch_path

END = np.uint64(0x1B873593CC9E2D51)
#: Words with at least this share of all tokens have their counts on every
#: worker, at most 1 / share of them.
COMMON_SHARE = 2e-6
#: Pairs with at least this share, and at least four of them, are in the filter on
#: every worker. It has at most (1 + CHECKED_LEVELS) / share entries.
FREQUENT_SHARE = 2e-8
#: Powers below the least frequent count that are entered too, as each makes it
#: about thirty times less likely to take another pair for a frequent one.
CHECKED_LEVELS = 2
#: Weight of the single-word estimate: a factor and a power of the previous
#: word's count, as the number of different followers grows.
SMOOTHING, FOLLOWER_POWER = 4.0, 0.85
#: Training tokens, or distinct words, for each segment of stored counts.
SEGMENT_TOKENS = 1 << 21
#: Tokens whose pairs are counted together before they are sent to the segments.
COMBINED_TOKENS = 1 << 22
#: Bytes of text that are scored together.
SCORED_BYTES = 1 << 22
#: Bytes of a pair's hash that are kept within its segment; words keep all eight.
PAIR_BYTES = 5


def _tokens(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of some rows at a time, each text followed by an end token, and bounds."""
    for part in W.slices(texts, 2 * W.SLICE_BYTES):
        found = W.words(part)
        bounds = found.bounds + np.arange(len(found.bounds))
        tokens = np.full(bounds[-1], END)
        tokens[np.arange(len(found.hashes)) + found.rows()] = found.hashes
        yield tokens, bounds


def _previous(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each token's value of the token before; the first follows an end token."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[bounds[:-1]] = values[bounds[1:] - 1]
    return out


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before."""
    return W.mix(_previous(tokens, bounds) * np.uint64(3) + tokens)


def _segment(grams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each hash; ascending hashes have ascending segments."""
    return ((grams >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)).astype(np.int64)


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` as a binary value each."""
    width = values.itemsize * math.prod(values.shape[1:])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _hash_bytes(grams: np.ndarray, width: int) -> np.ndarray:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _hashes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The hashes of all packets of a column, in order."""
    packed = _joined(column, np.uint8).reshape(-1, width)
    whole = np.zeros((len(packed), 8), np.uint8)
    whole[:, :width] = packed
    return whole.view("<u8").ravel()


def _packets(grams: np.ndarray, segments: int, width: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ascending hashes by segment: the segments, their bounds and packed hashes."""
    segment = _segment(grams, segments)
    bounds = np.append(np.flatnonzero(np.append(True, segment[1:] != segment[:-1])) if len(grams) else [], len(grams)).astype(np.int64)
    return segment[bounds[:-1]], bounds, _binaries(_hash_bytes(grams, width), bounds)


def _enter(pairs: np.ndarray, levels: np.ndarray, lowest: int) -> np.ndarray:
    """A filter that holds each pair with all levels from ``lowest`` to its own."""
    blocks = np.zeros(int((levels - lowest + 1).sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(lowest, int(levels.max(initial=-1)) + 1):
        keys = level_keys(pairs[levels >= level], level)
        np.bitwise_or.at(blocks, (keys >> np.uint64(40)) % np.uint64(len(blocks)), bit_masks(keys))
    return blocks


def _levels(pairs: np.ndarray, lowest: int, blocks: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The highest level of each pair, plus one; zero where ``lowest`` is missing.
    Each pair's filter is the part of ``blocks`` with its start and size."""
    found = np.zeros(len(pairs), np.uint8)
    asking = np.arange(len(pairs))
    for level in range(lowest, 64):
        keys = level_keys(pairs[asking], level)
        masks = bit_masks(keys)
        asked = starts[asking] + (keys >> np.uint64(40)) % sizes[asking]
        asking = asking[blocks[asked] & masks == masks]
        if not len(asking):
            break
        found[asking] = level + 1
    return found


def _rounded(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts of a level, zero for none."""
    return np.where(levels > 0, 1.5 * 2.0 ** (levels.astype(float) - 1) - 0.5, 0.0)


@dataclass
class Known:
    """What every worker holds: counts of the common words, and each segment's
    filter of frequent pairs, those of level ``least`` and above."""

    words: np.ndarray
    counts: np.ndarray
    least: int
    blocks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """The count of each common word, zero for others."""
        return _looked_up(words, self.words, self.counts)

    def pair_levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each frequent pair, plus one; zero for others."""
        segment = _segment(pairs, len(self.starts))
        short = pairs & np.uint64(2 ** (8 * PAIR_BYTES) - 1)
        found = _levels(short, max(0, self.least - CHECKED_LEVELS), self.blocks, self.starts[segment], self.sizes[segment])
        return np.where(found > self.least, found, 0).astype(np.uint8)


def _looked_up(words: np.ndarray, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(held):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(held, words), len(held) - 1)
    return np.where(held[at] == words, counts[at], 0)


@dataclass
class NgramModel:
    """``tokens`` and ``kinds`` (distinct tokens) of the training texts, what the
    workers hold, and the table of all other counts by segment. Segments of words
    are numbered from -1 downwards, those of pairs from 0 upwards."""

    tokens: int
    kinds: int
    known: Broadcast
    stored: DataFrame

    @property
    def word_segments(self) -> int:
        return 1 + self.kinds // SEGMENT_TOKENS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _tokens(batch["text"]):
            kinds, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _count_pairs(segments: int):
    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(gathered), return_counts=True)
        segment, bounds, grams = _packets(pairs, segments, PAIR_BYTES)
        return pa.RecordBatch.from_arrays(
            [pa.array(segment), grams, _binaries(counts.astype(np.uint32), bounds)], ["segment", "grams", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for tokens, bounds in _tokens(batch["text"]):
                gathered.append(_pairs(tokens, bounds))
                if sum(map(len, gathered)) >= COMBINED_TOKENS:
                    yield packed(gathered)
                    gathered = []
        if gathered:
            yield packed(gathered)
    return run


def _store_pairs(least: int):
    """Sum the counts of a segment's pairs and enter them into its two filters."""
    def run(packets: pa.Table) -> pa.Table:
        pairs, counts = _hashes(packets["grams"], PAIR_BYTES), _joined(packets["counts"], np.uint32)
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, levels = pairs[first], np.frexp(np.add.reduceat(counts.astype(np.int64), first))[1] - 1
        often = levels >= least
        return pa.table({
            "segment": packets["segment"][:1],
            "frequent": pa.array([_enter(pairs[often], levels[often], max(0, least - CHECKED_LEVELS)).tobytes()], pa.binary()),
            "held": pa.array([_enter(pairs[~often], levels[~often], 0).tobytes()], pa.binary()),
            "counts": pa.nulls(1, pa.binary())})
    return run


def _store_words(rows: pa.Table) -> pa.Table:
    words = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return pa.table({
        "segment": rows["segment"][:1], "frequent": pa.nulls(1, pa.binary()),
        "held": pa.array([words[order].tobytes()], pa.binary()),
        "counts": pa.array([rows["n"].to_numpy()[order].tobytes()], pa.binary())})


def train(texts: DataFrame) -> NgramModel:
    """Count every word and word pair of ``texts`` (``text``; null: empty)."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    texts = texts.select(F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_count_words, "gram BIGINT, n BIGINT").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("gram")).first()
    common = words.where(F.col("n") >= COMMON_SHARE * tokens).toPandas()
    common_words = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common_words)

    least = max(2, math.ceil(math.log2(max(1, FREQUENT_SHARE * tokens))))
    segments, word_segments = 1 + tokens // SEGMENT_TOKENS, 1 + kinds // SEGMENT_TOKENS
    columns = "segment BIGINT, frequent BINARY, held BINARY, counts BINARY"
    pairs = texts.mapInArrow(_count_pairs(segments), "segment BIGINT, grams BINARY, counts BINARY")
    of_word = -1 - F.shiftright(F.shiftrightunsigned("gram", 40) * F.lit(word_segments), 24)
    others = words.where(F.col("n") < COMMON_SHARE * tokens).withColumn("segment", of_word.cast("bigint"))
    path = scratch_path(spark, "ngram-counts")
    pairs.groupBy("segment").applyInArrow(_store_pairs(least), columns).union(
        others.groupBy("segment").applyInArrow(_store_words, columns)).write.parquet(path)
    stored = spark.read.schema(columns).parquet(path)

    filters = {row.segment: np.frombuffer(row.frequent, np.uint64)
               for row in stored.where("segment >= 0").select("segment", "frequent").collect()}
    parts = [filters.get(s, np.zeros(1, np.uint64)) for s in range(segments)]
    sizes = np.array([len(part) for part in parts], np.uint64)
    known = Known(common_words[order], common["n"].to_numpy(np.int64)[order], least,
                  np.concatenate(parts), np.cumsum(sizes) - sizes, sizes)
    return NgramModel(tokens, kinds, spark.sparkContext.broadcast(known), stored.drop("frequent"))


@dataclass
class _Slice:
    """The tokens of some texts, and what is known of their words and pairs.
    ``word_at`` and ``pair_at`` give each token's place among the distinct ones."""

    tokens: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_at: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    levels: np.ndarray


def _read(texts: pa.ChunkedArray, known: Known) -> _Slice:
    found = list(_tokens(texts))
    tokens = np.concatenate([t for t, _ in found])
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(b) for _, b in found])))
    words, word_at = np.unique(tokens, return_inverse=True)
    pairs, pair_at = np.unique(_pairs(tokens, bounds), return_inverse=True)
    return _Slice(tokens, bounds, words, word_at, known.word_counts(words), pairs, pair_at, known.pair_levels(pairs))


def _ask(known: Broadcast, word_segments: int):
    """Packets of the words and pairs of a slice whose counts aren't known here."""
    def run(rows: pa.Table) -> pa.Table:
        part = _read(rows["text"], known.value)
        words, _, word_packets = _packets(part.words[part.counts == 0], word_segments, 8)
        pairs, _, pair_packets = _packets(part.pairs[part.levels == 0], len(known.value.starts), PAIR_BYTES)
        segment = np.concatenate((-1 - words, pairs))
        return pa.table({"slice": pa.array(np.full(len(segment), rows["slice"][0].as_py())), "segment": pa.array(segment),
                         "grams": pa.chunked_array([word_packets, pair_packets])})
    return run


def _answer(packets: pa.Table, stored: pa.Table) -> pa.Table:
    """The counts of words, or levels of pairs, that the packets to a segment ask for."""
    if not len(packets):
        return pa.table({"slice": pa.array([], pa.int64()), "segment": pa.array([], pa.int64()), "counts": pa.array([], pa.binary())})
    of_words = packets["segment"][0].as_py() < 0
    width = 8 if of_words else PAIR_BYTES
    grams, held = _hashes(packets["grams"], width), _joined(stored["held"], np.uint64)
    if of_words:
        found = _looked_up(grams, held, _joined(stored["counts"], np.int64) if len(stored) else held)
    elif len(held):
        found = _levels(grams, 0, held, np.zeros(len(grams), np.uint64), np.full(len(grams), len(held), np.uint64))
    else:
        found = np.zeros(len(grams), np.uint8)
    bounds = np.append(0, np.cumsum([len(p) // width for p in packets["grams"].to_pylist()]))
    return pa.table({"slice": packets["slice"], "segment": packets["segment"], "counts": _binaries(found, bounds)})


def _score(known: Broadcast, size: int):
    """Score the texts of a slice with the counts that came back."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        part = _read(rows["text"], known.value)
        segment = answers["segment"].to_numpy()
        order = np.argsort(np.where(segment < 0, -1 - segment, segment), kind="stable")
        words, pairs = (answers["counts"].take(pa.array(order[chosen[order]])) for chosen in (segment < 0, segment >= 0))
        part.counts[part.counts == 0] = _joined(words, np.int64)
        part.levels[part.levels == 0] = _joined(pairs, np.uint8)
        count = part.counts[part.word_at]
        before = _previous(count, part.bounds)
        pair = np.minimum(_rounded(part.levels)[part.pair_at], np.minimum(count, before))
        alone = (count + 1) / size
        weight = SMOOTHING * np.maximum(before, 1) ** FOLLOWER_POWER
        first = part.bounds[:-1]
        return pa.table({
            "doc_id": rows["doc_id"], "n_tokens": pa.array(np.diff(part.bounds)),
            "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
            "base_score": pa.array(np.add.reduceat(np.log10(alone), first)),
            "score": pa.array(np.add.reduceat(np.log10((pair + weight * alone) / (before + weight)), first))})
    return run


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score``, one row for each of ``docs``.

    ``score`` is the log10 probability of the whole text under the model, and
    ``base_score`` that of its words taken alone; ``n_known`` tokens occur in the
    training texts. Null and empty texts are one end token. Rows without doc_id, or
    that repeat one, are each scored on their own."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    slices = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SCORED_BYTES
    sliced = docs.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    asked = sliced.groupBy("slice").applyInArrow(
        _ask(model.known, model.word_segments), "slice BIGINT, segment BIGINT, grams BINARY")
    answers = asked.groupBy("segment").cogroup(model.stored.groupBy("segment")).applyInArrow(
        _answer, "slice BIGINT, segment BIGINT, counts BINARY")
    return sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _score(model.known, model.tokens + model.kinds + 1),
        "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE")
