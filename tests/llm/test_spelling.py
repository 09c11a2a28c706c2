"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from loglark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        best = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        out[word] = (best[1], n, len(near), best[0] and -best[0])
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = (row[0], root, *row[1:])
    return out


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_variants_match_all_pairs(spark, monkeypatch, broadcast):
    monkeypatch.setattr(spelling, "BROADCAST_ROWS", broadcast)
    random.seed(11)
    letters = "abcdeéÿ×ß"
    words = {"".join(random.choice(letters) for _ in range(random.randrange(6, 9))) for _ in range(60)}
    for word in list(words):
        for _ in range(3):
            at = random.randrange(len(word))
            words |= {w for w in (word[:at] + word[at + 1 :], word[:at] + "b" + word[at + 1 :], word[:at] + "c" + word[at:]) if len(w) > 5}
    counts = {w: random.choice([5, 6, 25, 30, 125, 700, 3500]) for w in words} | {"chainaa": 5, "chainab": 25, "chainbb": 125, "chainbc": 625, "chaincc": 3125}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word STRING, n BIGINT")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == expected(counts) and len(got) == len(counts)


@pytest.mark.parametrize("piece", [10, 1 << 20])
def test_counts_match_whole_texts(spark, odd_texts, piece):
    texts = ["Straße straße STRASSE×É, naïve_naïve" * 7, "ABCDEF abcdef Abcdefg " * 3, "x" * 5 + " " + "y" * 40, None, ""]
    docs = odd_texts.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts * 5)), "doc_id BIGINT, text STRING"))
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    counts = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", lower(r.text or "")))
    got = spelling.word_counts(docs, piece=piece).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5} and len(got) > 4


def test_no_words(spark, no_texts):
    assert spelling.spelling_variants(spelling.word_counts(no_texts)).count() == 0
