"""Spelling variants: rare words one edit away from a far more frequent one.

Comparing every pair of words is out of reach for the vocabulary of a large
corpus, and the full one-edit neighbourhood of a word over all letters has
hundreds of members. So letters are first hashed to eight symbols. Two words one
edit apart have reduced words at most one edit apart, and a reduced word has only
about a hundred such neighbours. These are generated and joined with the reduced
vocabulary, and the edit distance of the original words confirms each pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.sources.scratch import checkpoint_root

#: Letters are those of English and the accented ones of Latin-1.
ACCENTED = "À-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 5

#: Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
#: Characters of a text that are searched at once.
PIECE = 1 << 20
#: A vocabulary of at most so many words is broadcast instead of shuffling neighbourhoods.
BROADCAST_ROWS = 1_000_000

_LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
_SYMBOLS = "abcdefgh"


def _pieces(text: str, size: int) -> Iterator[tuple[int, int]]:
    """Borders that cut a long text only where no word is."""
    gap, start = re.compile(f"[^A-Za-z{ACCENTED}]"), 0
    while start < len(text):
        found = gap.search(text, start + size)
        end = found.start() if found else len(text)
        yield start, end
        start = end


def word_counts(docs: DataFrame, piece: int = PIECE) -> DataFrame:
    """``word, n`` over all of ``text``, with A-Z lower-cased, for words of at
    least six letters that occur at least five times. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, counts = re.compile(f"[a-z{ACCENTED}]{{{LEAST_LENGTH},}}"), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch["text"]:
                text = value.as_py().encode().lower().decode()  # bytes lower-case A-Z only
                for start, end in _pieces(text, piece):
                    counts.update(run.findall(text, start, end))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _reduced(word: Column) -> Column:
    return F.translate(word, "".join(_LETTERS), "".join(_SYMBOLS[crc32(c.encode()) % len(_SYMBOLS)] for c in _LETTERS))


def _neighbourhood(word: Column) -> Column:
    """All that deleting, replacing or inserting one symbol makes of a word (also
    the word itself, by replacing a symbol with its like)."""
    def edits(places: Column, skipped: int, middles: list[str]) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), places), lambda at: F.transform(
            F.array(*map(F.lit, middles)), lambda middle: F.concat(
                F.substring(word, F.lit(1), at - 1), middle, F.substring(word, at + skipped, F.length(word))))))

    shorter_or_equal, longer = edits(F.length(word), 1, ["", *_SYMBOLS]), edits(F.length(word) + 1, 0, [*_SYMBOLS])
    return F.array_distinct(F.concat(shorter_or_equal, longer))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two of ``words`` (``word, n``) that
    differ by one inserted, deleted or replaced letter, each way round."""
    vocabulary = words.select(_reduced(F.col("word")).alias("_reduced"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    if words.count() <= BROADCAST_ROWS:
        vocabulary = F.broadcast(vocabulary)
    edited = words.withColumn("_edited", F.explode(_neighbourhood(_reduced(F.col("word")))))
    return edited.join(vocabulary, (F.col("_edited") == F.col("_reduced")) & (F.levenshtein("word", "near", 1) == 1)).select(
        "word", "n", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at ``word`` ends. A
    form is more frequent than its variant, so chains end; each step doubles the
    distance that is covered."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        roots = joined.drop("_moved")
        if joined.where("_moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for all of ``words`` (``word, n``,
    no word twice).

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order) if it is at least five times as frequent; otherwise null.
    ``root`` is where following the forms ends, the word itself if it has none;
    words with the same root are one group of variants. An empty vocabulary
    gives an empty result."""
    checkpoint_root(words.sparkSession)
    words = words.select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("_best"))
    best = best.withColumn("_form_n", -F.col("_best.less")).withColumn("_is", F.col("_form_n") >= DOMINANCE * F.col("n")).select(
        "word", "n_near", F.when(F.col("_is"), F.col("_best.form")).alias("form"), F.when(F.col("_is"), F.col("_form_n")).alias("form_n")).checkpoint()
    roots = _last_forms(best.where("form IS NOT NULL"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
