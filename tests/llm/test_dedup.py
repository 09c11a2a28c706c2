"""Copies, near copies and repeated passages against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglark.llm import blocks, exact_dedup, jaccard_join, near_dedup, substring_dedup
from loglark.llm.components import connected_components


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect()}


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text).cast("string")])
def test_copies_are_compared_by_their_text(spark, odd_texts, content_hash):
    """The second hash is the text's length, so that different texts collide."""
    texts = texts_of(odd_texts)
    for keep, best in (("smallest", min), ("largest", max)):
        got = exact_dedup.copy_groups(odd_texts, keep, content_hash).collect()
        assert len(got) == len(texts)
        for r in got:
            group = [i for i, t in texts.items() if lower(t) == lower(texts[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (best(group), len(group), best(group) == r.doc_id)


def test_components_match_union_find(spark):
    random.seed(2)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 440)] + [(5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in got} == {x: find(x) for x in linked} and len(got) == len(linked)


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(texts, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return sets, group


@pytest.fixture(scope="session")
def edited_copies(spark, odd_texts):
    """Three families of ever more edited copies, and the odd rows."""
    random.seed(3)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for base in range(3):
        words = [random.choice(vocabulary) for _ in range(80)]
        for copy in range(12):
            edited = list(words)
            for _ in range(copy // 2):
                edited[random.randrange(len(edited))] = random.choice(vocabulary)
            rows.append((100 + 20 * base + copy, " ".join(edited)))
    return odd_texts.where("doc_id <> 6").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))


@pytest.mark.parametrize("size, block", [(2, 500), (5, 4)])
def test_near_copies_match_brute_force(edited_copies, monkeypatch, size, block):
    """Small blocks make one family span several tasks' units."""
    monkeypatch.setattr(blocks, "BLOCK", block)
    docs = edited_copies
    sets, group = expected_groups(texts_of(docs), size)
    got = near_dedup.near_copy_groups(docs, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size, percent, broadcast", [(4, 85, 10**6), (2, 80, 0), (1, 50, 10**6)])
def test_similar_groups_match_brute_force(edited_copies, monkeypatch, size, percent, broadcast):
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", broadcast)
    sets, group = expected_groups(texts_of(edited_copies), size, percent)
    got = jaccard_join.similar_groups(edited_copies, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_miss_hardly_any_link(spark, data_root):
    """The joined groups are exact; sharing one of them is what MinHash may miss."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    exact = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs, 5, 80).collect()}
    found = {r.doc_id: r.component_id for r in near_dedup.near_copy_groups(docs, 5, 80).collect()}
    linked = [i for i, group in exact.items() if i != group]
    assert len(linked) > 50 and sum(found[i] == exact[i] for i in linked) >= 0.99 * len(linked)
    assert all(found[i] == i for i, group in exact.items() if i == group)


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_similar_sets_share_a_signature_and_close_sketches(percent):
    """Pairs that are just similar enough, of every size up to 150 and some larger ones."""
    random.seed(percent)
    close = jaccard_join._sketches_close(percent)
    for size in [*range(1, 150), *range(150, 1500, 45)]:
        common = size - random.randrange(size * (100 - percent) // 100 + 1)
        extra = common * 100 // percent - size
        a = [random.getrandbits(64) for _ in range(size)]
        b = a[:common] + [random.getrandbits(64) for _ in range(random.randrange(extra + 1))]
        assert 100 * common >= percent * len(set(a + b))
        h, bounds = np.array(sorted(a) + sorted(b), np.uint64), np.array([0, len(a), len(a) + len(b)])
        found = [set(), set()]
        for made, borders in jaccard_join.set_signatures(h, bounds, percent):
            for row in (0, 1):
                found[row] |= set(made[borders[row] : borders[row + 1]].tolist())
        assert found[0] & found[1] or set(a) == set(b), size
        assert close(pa.chunked_array([jaccard_join.parity_sketches(h, bounds)])).all()


def expected_left(texts, window):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - window + 1):
            piece = data[p : p + window]
            if piece in seen:
                gone[p : p + window] = b"\1" * window
            seen.add(piece)
        out[i] = (len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("shard,frequent,segments", [
    (substring_dedup.SHARD_BYTES, substring_dedup.FREQUENT, 512), (600, 10**6, 512), (600, 8, 512), (600, 2, 512), (600, 8, 0)])
def test_repeated_passages_match_brute_force(spark, odd_texts, monkeypatch, shard, frequent, segments):
    """Without any segment for the filter, repeated anchors are joined."""
    monkeypatch.setattr(substring_dedup, "FILTER_SEGMENTS", segments)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard)
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    random.seed(4)
    noise = lambda n: "".join(random.choice("abcdé ") for _ in range(n))
    shared = [noise(n) for n in (99, 100, 130, 400)]
    rows = [(50 - k, noise(random.randrange(150)) + random.choice(shared) + noise(40) + random.choice(shared)) for k in range(40)]
    rows += [(60, "ab" * 150), (61, "b" * 99), (62, rows[0][1]), (63, None)]
    docs = odd_texts.where("doc_id NOT IN (6, 9)").select("doc_id", "text").where("doc_id < 10").union(
        spark.createDataFrame([(i + 100, t) for i, t in rows], "doc_id BIGINT, text STRING"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected_left(texts_of(docs), substring_dedup.WINDOW)


def test_empty_tables(no_texts):
    assert exact_dedup.copy_groups(no_texts).count() == 0
    assert near_dedup.near_copy_groups(no_texts).count() == 0
    assert jaccard_join.similar_groups(no_texts).count() == 0
    assert substring_dedup.remove_repeats(no_texts).count() == 0
