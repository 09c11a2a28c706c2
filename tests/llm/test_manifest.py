"""The hash tree against one built in memory, and the versions of changed records."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loglark.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and every leaf's siblings as (before, after) from its level up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at - at % 3
            paths[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
            places[leaf] = at // 3
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def fold(leaf, path):
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_tree_matches_one_built_in_memory(spark, monkeypatch, levels):
    """Small blocks make a tree span several stages."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    random.seed(levels)
    sizes = {None: 4, "": 1, "big": 70, "é": 9, "z": 28, "Z": 10}
    rows = [(i, s, digest(f"{s} {i}"), digest(f"{s} {i}" + " changed" * (i % 2))) for s, n in sizes.items() for i in random.sample(range(999), n)]
    rows += [(5000, "big", digest("first"), digest("first")), (5000, "big", digest("second"), digest("x")), (None, "z", digest("n"), None)]
    random.shuffle(rows)
    records = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, leaf STRING, changed STRING")
    subroots, paths = {}, {}
    for source in sizes:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subroots[source], found = tree([r[2] for r in own])
        paths |= {r[2]: path for r, path in zip(own, found)}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = tree([subroots[s] for s in order])
    got = merkle.manifest(records).collect()
    assert len(got) == len(rows)
    source_of, changed = {r[2]: r[1] for r in rows}, {r[2]: r[3] for r in rows}
    for r in got:
        path = paths[r.leaf] + upper[order.index(source_of[r.leaf])]
        assert (r.subroot, r.root, r.proof_sha256) == (subroots[source_of[r.leaf]], root, digest("".join(a + b for a, b in path)))
        if changed[r.leaf] is not None:
            assert r.folded_root == fold(changed[r.leaf], path)
            assert r.verified == (changed[r.leaf] == r.leaf)


def test_a_version_copies_one_node_of_each_level(spark):
    rows = [(i, "s", digest(str(i)), digest("new") if i == 3 else digest(str(i))) for i in range(30)]
    got = merkle.record_versions(spark.createDataFrame(rows, "doc_id BIGINT, source STRING, leaf STRING, changed STRING")).where("doc_id = 3").first()
    assert len(got.version) == 5 and got.version[0] == digest("new") and got.version[-1] != got.root


def test_single_records_and_empty_tables(spark, no_texts):
    one = spark.createDataFrame([(7, None, "a", "a")], "doc_id BIGINT, source STRING, leaf STRING, changed STRING")
    assert merkle.manifest(one).collect() == [(7, "a", "a", "a", digest(""), "a", True)]
    assert merkle.manifest(one.where("doc_id < 0")).count() == 0


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "é")]
    got = spark.createDataFrame(rows, "a STRING, b STRING").select(merkle.record_digest(F.col("a"), F.col("b"))).collect()
    parts = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r[0] for r in got] == [digest(parts(a) + parts(b)) for a, b in rows]
