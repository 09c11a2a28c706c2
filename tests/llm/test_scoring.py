"""Learned scores: accuracy on held-out labels, and exact counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loglark.llm import bloom, jobs, ngram_model, quality_classifier, toxicity
from loglark.llm import words as W
from loglark.sources.tables import read_table


def held_out_rates(spark, data_dir, job, label):
    rows = job(spark, data_dir).join(read_table(spark, data_dir, "labels"), "doc_id").where("held_out").toPandas()
    return (rows["predicted"] == rows[label]).mean()


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert held_out_rates(spark, folder, jobs.score_quality, "quality") >= 0.95
    assert held_out_rates(spark, folder, jobs.score_toxicity, "toxic") >= 0.93


def test_scores_of_odd_texts_and_without_labels(spark, odd_texts, no_texts):
    labels = spark.createDataFrame([(1, None), (4, 1), (4, 1), (5, 0)], "doc_id BIGINT, label INT")
    for docs, known in ((odd_texts, labels), (odd_texts, labels.limit(0)), (no_texts, labels)):
        features = quality_classifier.document_features(docs)
        quality = quality_classifier.score(features, quality_classifier.train(features, known)).collect()
        toxic = toxicity.score(docs, toxicity.train(docs, known)).collect()
        for rows in (quality, toxic):
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_maximal_segments_match_their_definition():
    """A run is maximal if all shorter runs inside score less, and no run that
    contains it has that property too."""
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(0, 12)).astype(float)
        total = np.append(0, np.cumsum(scores))
        spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        tight = [(a, b) for a, b in spans if all(
            total[d] - total[c] < total[b] - total[a] for c, d in spans if a <= c and d <= b and (c, d) != (a, b)) and total[b] > total[a]]
        expected = [x for x in tight if not any(y != x and y[0] <= x[0] and x[1] <= y[1] for y in tight)]
        assert [x[:2] for x in toxicity.maximal_segments(scores)] == sorted(expected)


def test_language_model_counts_are_exact(spark, odd_texts, no_texts):
    lines = ["the cat sat on the mat", "The cat sat", "a dog sat on the log", None, ""]
    train = spark.createDataFrame([(t,) for t in lines], "text STRING")
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for line in lines for t in tokens(line))
    total, kinds = sum(counts.values()), len(counts)
    docs = odd_texts.select("doc_id", "text").union(spark.createDataFrame([(20, "the cat sat"), (21, "mat the on")], "doc_id BIGINT, text STRING"))
    model = ngram_model.train(train)
    assert (model.tokens, model.kinds) == (total, kinds)
    got = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    for doc_id, text in [(r.doc_id, r.text) for r in docs.collect()]:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        row = got[doc_id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert got[20].score > got[21].score
    assert ngram_model.score(no_texts, ngram_model.train(no_texts)).count() == 0


def test_language_model_scores_alike_wherever_counts_are_held(spark, monkeypatch):
    """Shares above one leave all counts to the stored segments, as most are in a
    huge corpus; shares of zero give every worker all of them that it may hold."""
    lines = ["the cat sat on the mat", "the cat sat", "a dog sat on the log", "", *["on the mat"] * 9]
    texts = [line.split() + [None] for line in lines]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    total = sum(words.values())
    train = spark.createDataFrame([(t,) for t in lines], "text STRING")
    docs = spark.createDataFrame([(1, "the cat sat on the log"), (2, "mat the zebra sat"), (3, ""), (4, "on the mat " * 50)],
                                 "doc_id BIGINT, text STRING")

    def probability(before, word):
        m = 4 * max(1, words[before]) ** 0.85
        n = pairs[before, word]
        rounded = min(1.5 * 2 ** math.floor(math.log2(n)) - 0.5, words[before], words[word]) if n else 0
        return (rounded + m * (words[word] + 1) / (total + len(words) + 1)) / (words[before] + m)

    for common, frequent, segment in ((1.1, 1.1, 7), (1.1, 0, 1 << 21), (0, 1.1, 7), (0, 0, 7)):
        monkeypatch.setattr(ngram_model, "COMMON_SHARE", common)
        monkeypatch.setattr(ngram_model, "FREQUENT_SHARE", frequent)
        monkeypatch.setattr(ngram_model, "SEGMENT_TOKENS", segment)
        monkeypatch.setattr(ngram_model, "SCORED_BYTES", 30)
        got = {r.doc_id: r.score for r in ngram_model.score(docs, ngram_model.train(train)).collect()}
        for doc_id, text in docs.collect():
            tokens = text.split() + [None]
            expected = sum(math.log10(probability(b, w)) for b, w in zip([None, *tokens], tokens))
            assert math.isclose(got[doc_id], expected, rel_tol=1e-9)


def test_language_model_scores_rows_without_an_id_on_their_own(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b c"), (None, None), (7, "a"), (7, "a")], "doc_id BIGINT, text STRING")
    got = ngram_model.score(docs, ngram_model.train(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 3), (0, 4), (7, 2), (7, 2)]


def test_bloom_counts_are_never_too_low(spark):
    counts = spark.range(1, 5001).select(F.xxhash64("id").alias("gram"), (F.col("id") % 40 + 1).alias("n"))
    held = bloom.build_filter(counts)
    rows = counts.toPandas()
    exact, found = rows["n"].to_numpy(), held.counts(rows["gram"].to_numpy(np.int64).view(np.uint64))
    assert (found >= 2.0 ** np.floor(np.log2(exact))).all()
    assert (found <= 2.0 ** (np.floor(np.log2(exact)) + 1)).mean() > 0.95
    others = W.mix(np.arange(10**6, 10**6 + 20_000, dtype=np.uint64))
    assert (held.counts(others) > 0).mean() < 0.06


def test_words_do_not_cross_rows():
    part = next(W.slices(pa.array(["ab", "c d", None, "", "AB"])))
    found = W.words(part)
    assert np.diff(found.bounds).tolist() == [1, 2, 0, 0, 1] and found.hashes[0] == found.hashes[3]


def test_passages_are_expected_as_rarely_as_in_random_words():
    """No more runs of a given score than the extreme-value constants allow."""
    rng = np.random.default_rng(3)
    values, shares = np.array([3.0, 1.2, -0.5]), np.array([0.01, 0.05, 0.94])
    decay, factor = toxicity._chance(values, shares)
    assert math.isclose(shares @ np.exp(decay * values), 1, rel_tol=1e-6)
    n = 200_000
    found = [s for _, _, s in toxicity.maximal_segments(rng.choice(values, n, p=shares))]
    for least in (3, 5, 7):
        expected = factor * n * math.exp(-decay * least)
        assert expected / 20 < sum(s >= least for s in found) <= expected * 1.1
