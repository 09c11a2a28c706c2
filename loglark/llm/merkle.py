"""A hash tree over a dataset, and the versions that changed records lead to.

Records are the leaves. Every source has a tree of its own, ordered by doc_id,
and the roots of the sources, ordered by name, are the leaves of one tree above
them. A node is the SHA-256 of its (at most three) children.

The tree is persistent: a changed record makes a new version that copies only
the ancestors of its leaf and shares all other nodes with the original, so the
versions of a million changed records cost a million paths, not a million trees.

Leaves are dealt in aligned blocks of 243. A task builds the subtree of a block;
the roots of the blocks are the leaves of the next stage, which is cut into
blocks again, until one node per tree is left. On the way back down each block
hears which nodes lie beside the path above it, so a version that starts inside
a block goes on to the root without the rest of the tree. No task holds more
than a block, however large a source is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglark.sources.scratch import checkpoint_root

FANOUT = 3
#: Levels that one block spans.
BLOCK_LEVELS = 5

_PATH = [T.StructField(name, T.ArrayType(T.StringType())) for name in ("lefts", "rights")] + [T.StructField("top", T.StringType())]


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and
    its text; null as a dash. No two different records read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their ``tree``, and its ``size``.

    The rows are sorted over all tasks and numbered from the counts of each
    task's share, so a tree may be spread over any number of tasks."""
    at = F.monotonically_increasing_id()
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    rows = rows.withColumn("_at", at).withColumn("_task", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    shares = rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "tree", "_task", (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"))
    return rows.join(shares, ["tree", "_task"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _levels(block: pa.Table, most: int) -> list[list[str]]:
    """The digests of a block's subtree, from its leaves to its root."""
    size, height = block["size"][0].as_py(), 0
    while height < most and FANOUT**height < size:
        height += 1
    levels = [block["digest"].to_pylist()]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return levels


def _block_root(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("pos")
    return pa.table({"tree": block["tree"][:1], "pos": block["block"][:1], "size": [-(-block["size"][0].as_py() // FANOUT**levels)],
                     "digest": _levels(block, levels)[-1]})


def _block_paths(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The block's nodes with the digests on both sides of their way to the top."""
    block = block.sort_by("pos")
    below = _levels(block, levels)[:-1]
    upper_lefts, upper_rights, top = (above[name][0].as_py() for name in ("lefts", "rights", "top"))
    lefts, rights = [], []
    for at in range(len(block)):
        left, right = [], []
        for level in below:
            run = at - at % FANOUT
            left.append("".join(level[run:at]))
            right.append("".join(level[at + 1 : run + FANOUT]))
            at //= FANOUT
        lefts.append(left + upper_lefts)
        rights.append(right + upper_rights)
    texts = pa.list_(pa.string())
    return (block.append_column("lefts", pa.array(lefts, texts)).append_column("rights", pa.array(rights, texts))
            .append_column("top", pa.array([top] * len(block), pa.string())))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at each border between blocks, up to one node per tree."""
    levels, width = BLOCK_LEVELS, FANOUT**BLOCK_LEVELS
    stages, largest = [nodes.withColumn("block", F.floor(F.col("pos") / width))], nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1 or len(stages) == 1:
        roots = stages[-1].select("tree", "block", "pos", "size", "digest").groupBy("tree", "block").applyInArrow(
            lambda block: _block_root(block, levels), "tree STRING, pos BIGINT, size BIGINT, digest STRING")
        stages.append(roots.checkpoint().withColumn("block", F.floor(F.col("pos") / width)))
        largest = -(-largest // width)
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first stage's nodes with their paths (``lefts, rights, top``), given
    those of each tree's last node."""
    levels, paths = BLOCK_LEVELS, tops
    for nodes in reversed(stages[:-1]):
        paths = nodes.groupBy("tree", "block").cogroup(
            paths.select("tree", "pos", "lefts", "rights", "top").groupBy("tree", "pos")).applyInArrow(
            lambda block, above: _block_paths(block, above, levels), T.StructType(nodes.schema.fields + _PATH))
    return paths


def _copied(leaf: Column) -> Column:
    """The ancestors that a version with this leaf copies, lowest first."""
    beside = F.arrays_zip("lefts", "rights")
    return F.aggregate(beside, F.array(leaf), lambda path, node: F.concat(
        path, F.array(F.sha2(F.concat(node["lefts"], F.element_at(path, -1), node["rights"]), 256))))


def record_versions(records: DataFrame) -> DataFrame:
    """The tree over ``records`` (``doc_id, source, leaf, changed``) and, for
    each of them, the version in which ``changed`` takes the place of ``leaf``.

    Returns ``doc_id, source, leaf, subroot, root``, the digests that the version
    shares along its path (``lefts`` and ``rights``: on each level, those before
    and after the path, run together) and ``version``, the digests it has of its
    own: the changed leaf and its copied ancestors. The last is the version's
    root; it equals ``root`` only if the record is unchanged.

    Records of one source and doc_id are ordered by their leaf; a null doc_id
    comes first, and records without a source form one of their own, before all
    others. An empty table has no tree and gives an empty result."""
    checkpoint_root(records.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = records.select(
        tree.alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), "source", F.col("leaf").alias("digest"), "changed").checkpoint()
    stages = _climb(_numbered(leaves, "doc_id", "digest"))
    sources = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    upper = _climb(_numbered(sources, "member"))
    none = F.array().cast("array<string>")
    root = upper[-1].select("tree", "pos", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("top"))
    sources = _descend(upper, root).select(
        F.col("member").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "lefts", "rights", F.col("digest").alias("top")).checkpoint()
    top = root.select("top").first()
    return _descend(stages, sources).select(
        "doc_id", "source", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(top and top[0]).alias("root"),
        "lefts", "rights", _copied(F.col("changed")).alias("version"))


def manifest(records: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for
    the same ``records``: the tree's digests, one digest over all siblings on the
    way to the root, and whether the record as received still leads to the root
    (a null ``changed`` doesn't)."""
    siblings = F.array_join(F.zip_with("lefts", "rights", lambda left, right: F.concat(left, right)), "")
    folded = F.element_at("version", -1)
    return record_versions(records).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
        folded.eqNullSafe(F.col("root")).alias("verified"))
