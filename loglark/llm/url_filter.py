"""Judging URLs by rules, and by path templates learned from labelled URLs.

Every host has a tree of path templates: a path is followed segment by segment,
and where a branch has numbered or very many children, they are generalised to
``*``. Sibling templates whose share of bad labels doesn't differ clearly are
judged together, the others on their own. A template is rejected when its
purity, the smoothed share of good labels, is below one half.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.operators.joins import join_spread
from loglark.sources.scratch import checkpoint_root

#: Segments at which branches with very many children are generalised. Further down
#: only numbered segments are, and siblings are merged by their shares of bad labels.
LEVELS = 4
#: A branch with more kinds of children than this is generalised.
MOST_BRANCHES = 50
#: Smoothing: as many labels as this are assumed, with this share of good ones.
PRIOR_LABELS, PRIOR_PURITY = 4.0, 0.9
#: Standard errors between two shares that make branches differ.
CLEAR_DIFFERENCE = 2.5


class Rule(NamedTuple):
    """``verdict`` is ``block`` or ``allow``, for ``host`` and its subdomains
    and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_column(rules: Sequence[Rule], what) -> Column:
    """``what(rule)`` of the longest rule that fits; null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        chosen = F.when(here & F.startswith("path", F.lit(rule.path)), F.lit(what(rule))).otherwise(chosen)
    return chosen


def _numbers_generalised(path: Column) -> Column:
    """``path`` with ``*`` in place of every segment that holds a digit."""
    return F.regexp_replace(path, "(?<=/)[^/0-9]*+[0-9][^/]*", "*")


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host, path`` and others) with the ``template`` of each path.
    Numbered segments are generalised already. Children are counted per host and
    branch with a fixed-size sketch, and every level is stored before the next."""
    checkpoint_root(paths.sparkSession)
    out = paths.withColumn("template", F.lit(""))
    for level in range(2, LEVELS + 2):
        segment = F.split_part("path", F.lit("/"), F.lit(level))
        crowded = out.groupBy("host", "template").agg(F.approx_count_distinct(segment).alias("_kinds")).where(
            F.col("_kinds") > MOST_BRANCHES)
        step = F.when(F.col("_kinds").isNotNull(), F.lit("*")).otherwise(segment)
        out = join_spread(out, crowded, ["host", "template"], "left").withColumn(
            "template", F.when(segment == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), step))
        ).drop("_kinds").checkpoint()
    deeper = F.filter(F.split("path", "/"), lambda segment, at: (at > LEVELS) & (segment != ""))
    steps = F.transform(deeper, lambda segment: F.concat(F.lit("/"), segment))
    return out.withColumn("template", F.concat("template", F.array_join(steps, "")))


def _purity(good: Column, labelled: Column) -> Column:
    return (good + PRIOR_LABELS * PRIOR_PURITY) / (labelled + PRIOR_LABELS)


def rejected_templates(templates: DataFrame) -> DataFrame:
    """``host, template`` of the templates to reject, from ``templates``
    (``host, template, n, b``: labelled URLs, and the bad ones among them)."""
    own = templates.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    own = own.withColumn("_parent", F.regexp_replace("template", "[^/]*$", "")).checkpoint()
    family = own.groupBy("host", "_parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    rest = 1 - _purity(F.col("all_n") - F.col("all_b") - F.col("n") + F.col("b"), F.col("all_n") - F.col("n"))
    mine = 1 - _purity(F.col("n") - F.col("b"), F.col("n"))
    error = F.sqrt(mine * (1 - mine) / (F.col("n") + PRIOR_LABELS) + rest * (1 - rest) / (F.col("all_n") - F.col("n") + PRIOR_LABELS))
    # Templates are empty or begin with a slash, so no template is named like the merged ones.
    group = F.when(F.abs(mine - rest) > CLEAR_DIFFERENCE * error, F.col("template")).otherwise("merged")
    judged = join_spread(own, family, ["host", "_parent"]).select("host", "template", "n", "b", "_parent", group.alias("_group")).checkpoint()
    together = judged.groupBy("host", "_parent", "_group").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    bad = together.where(_purity(F.col("n") - F.col("b"), F.col("n")) < 0.5).select("host", "_parent", "_group")
    return join_spread(judged, bad, ["host", "_parent", "_group"], "left_semi").select("host", "template")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``
    (``page_id, url``).

    The longest fitting rule decides; such pages are also the labelled ones from
    which templates are learned for the rest. A null url, or one without
    ``://``, has an empty host and path. Repeated rows are judged and returned
    each."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", _rule_column(rules, lambda r: r.host + r.path)).withColumn(
        "_ruled", _rule_column(rules, lambda r: r.verdict))
    ruled = ruled.withColumn("_path", _numbers_generalised(F.col("path")))
    # Pages differ mostly in numbers; what is left is far smaller than the table.
    paths = ruled.groupBy("host", F.col("_path").alias("path")).agg(
        F.count("_ruled").alias("n"), F.count_if(F.col("_ruled") == "block").alias("b"))
    known = path_templates(paths)
    rejected = join_spread(known, rejected_templates(known), ["host", "template"], "left_semi").select(
        "host", F.col("path").alias("_path"), F.lit("block").alias("_rejected")).checkpoint()
    return join_spread(ruled, rejected, ["host", "_path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", "_rejected", F.lit("allow")).alias("verdict"))
