"""Requests that don't look like what visitors of the site ordinarily ask for.

A request is described by its traits: method, first path segment, file ending,
names of its parameters, punctuation and length. How ordinary a trait is follows
from the number of different hosts that were served a request with it, so one
busy scanner can't make its own probes ordinary, and refused requests teach
nothing. The score of a request is the surprise of its traits in bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.functions import resource_of
from loglark.operators.joins import join_spread
from loglark.sources.scratch import checkpoint_root

#: Size of the sketches that count hosts (2^10 registers, about 3% error).
SKETCH_LG_K = 10


def request_traits(method: Column, path: Column) -> Column:
    """ARRAY<STRUCT<kind, value>> without repeated elements. A request of a
    single word has no method."""
    def masked(text: Column) -> Column:
        return F.regexp_replace(text, "[0-9]+", "0")

    def trait(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def traits(kind: str, pattern: str, group: int) -> Column:
        values = F.array_distinct(F.regexp_extract_all(path, F.lit(pattern), F.lit(group)))
        return F.transform(values, lambda value: trait(kind, masked(value)))

    resource = resource_of(path)
    single = [
        trait("method", F.when(method != path, method).otherwise("")),
        trait("section", masked(F.regexp_extract(resource, "^/?[^/]*", 0))),
        trait("ending", masked(F.lower(F.regexp_extract(resource, r"\.([^./]*)\z", 1)))),
        trait("length", F.floor(F.log2(F.length(path) + 1)).cast("string")),
    ]
    return F.array_distinct(F.concat(
        F.array(*single), traits("parameter", "[?&]([^=&#]*)", 1), traits("sign", r"[^\p{L}\p{N}]", 0)))


def trait_surprise(traits: DataFrame) -> DataFrame:
    """``kind, value, bits`` of ``traits`` (``kind, value, visitors``).

    A value is never more surprising than meeting any value of its kind that
    only one visitor has: where everybody asks for a folder of their own, a new
    folder is nothing special."""
    kinds = traits.groupBy("kind").agg(F.sum("visitors").alias("_all"), F.count_if(F.col("visitors") == 1).alias("_single"))
    share = F.greatest(F.col("visitors"), F.col("_single") + 0.5) / (F.col("_all") + 1)
    return traits.join(F.broadcast(kinds), "kind").select("kind", "value", F.greatest(-F.log2(share), F.lit(0.0)).alias("bits"))


def suspicious_requests(parsed: DataFrame, ordinary_share: float = 0.999) -> DataFrame:
    """The requests that surprise more than ``ordinary_share`` of all served ones,
    the most surprising first.

    Returns per method and path ``requests``, ``refused`` (status 400 and above),
    ``hosts`` (estimated), ``score`` in bits and ``reason``, the trait that
    surprises most. A log in which nothing was served gives no rows."""
    checkpoint_root(parsed.sparkSession)
    is_served = F.col("status") < 400
    requests = parsed.groupBy("method", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~is_served).alias("refused"),
        F.hll_sketch_agg("host", SKETCH_LG_K).alias("_hosts"),
        F.hll_sketch_agg(F.when(is_served, F.col("host")), SKETCH_LG_K).alias("_served"),
    ).withColumn("traits", request_traits(F.col("method"), F.col("path"))).checkpoint()

    # Many requests share all their traits; such a shape is scored once.
    shapes = requests.groupBy("traits").agg(F.hll_union_agg("_served").alias("_served")).checkpoint()
    held = shapes.select(F.inline("traits"), "_served")
    visitors = held.groupBy("kind", "value").agg(F.hll_sketch_estimate(F.hll_union_agg("_served")).alias("visitors"))
    parts = join_spread(shapes.select("traits", F.inline("traits")), trait_surprise(visitors), ["kind", "value"])
    scores = parts.groupBy("traits").agg(
        F.round(F.sum("bits"), 1).alias("score"), F.max(F.struct("bits", "kind", "value")).alias("_most"))
    scored = join_spread(requests, scores, ["traits"]).select(
        "method", "path", "requests", "refused", F.hll_sketch_estimate("_hosts").alias("hosts"), "score",
        F.concat_ws(" ", "_most.kind", "_most.value").alias("reason")).checkpoint()

    served = scored.where("requests > refused")
    limit = served.agg(F.percentile("score", ordinary_share, F.col("requests") - F.col("refused"))).first()[0]
    return scored.where(F.col("score") > F.lit(limit)).orderBy(F.desc("score"), "path", "method")
