"""PageRank over the session clickstream graph.

Power iteration with DataFrames: each step joins the current ranks with the
out-normalised edges and sums contributions per target. Rank of nodes without
out-edges (dangling nodes) and the teleport share are spread evenly. Each step
is materialised with a reliable checkpoint (under the session's checkpoint
folder), which keeps the plan short however many steps are needed; the
convergence test and the dangling mass are two scalars read per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.sources.scratch import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 2000) -> DataFrame:
    """``node, rank`` for a weighted directed graph given as ``src, dst, weight``.

    Ranks sum to 1; iteration stops when the total absolute change of a step
    falls below ``tol``. Not reaching that within ``max_iter`` steps is an error.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # The edge list is materialised once; every step reads it from there.
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node STRING, rank DOUBLE")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
        .checkpoint()
    )
    ranks = (
        nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("share") * F.col("rank")).alias("incoming"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
            .select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("prev_rank"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still moved by {stats['delta']:.3g} in step {max_iter}")
