"""PageRank against a dense power iteration; sketches within their bounds."""

import datetime
import math

from pyspark.sql import functions as F

from loglark.operators import active, approx, graph
from loglark.plans import inputs


def test_pagerank_matches_dense_iteration(spark):
    # A small graph made up for the test, with a dangling node "d".
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 3.0), ("c", "d", 1.0), ("e", "a", 1.0)]
    ranks = {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src STRING, dst STRING, weight DOUBLE")).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    n = len(nodes)
    out = {v: sum(w for s, _, w in edges if s == v) for v in nodes}
    r = {v: 1.0 / n for v in nodes}
    for _ in range(10_000):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * (dangling / n + sum(r[s] * w / out[s] for s, d, w in edges if d == v)) for v in nodes}
        delta = sum(abs(new[v] - r[v]) for v in nodes)
        r = new
        if delta < 1e-12:
            break
    assert math.isclose(sum(ranks.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert abs(ranks[v] - r[v]) < 1e-9


def test_sketch_results_hold_their_bounds(spark, medium_dir):
    parsed = inputs.parsed(spark, medium_dir).cache()
    exact = {r.date: r.n for r in parsed.where("date IS NOT NULL").groupBy("date").agg(F.count_distinct("host").alias("n")).collect()}
    est = {r.date: r.approx_unique_hosts for r in approx.approx_unique_hosts_per_day(parsed).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    n = parsed.count()
    counts = {r.path: r["count"] for r in parsed.groupBy("path").count().collect()}
    heavy = {r.path: r.approx_count for r in approx.approx_top_paths(parsed).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[p] >= 0.005 * n and abs(heavy[p] - counts[p]) <= 0.001 * n for p in heavy)

    sizes = {}
    for r in parsed.where("size IS NOT NULL").select("status", "size").collect():
        sizes.setdefault(r.status, []).append(r.size)
    for r in approx.approx_size_quantiles(parsed).collect():
        values = sorted(sizes[r.status])
        m = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * m for k in ranks), (r.status, q)


def test_active_hosts_come_from_stored_summaries(spark, medium_dir, tmp_dir):
    parsed = inputs.parsed(spark, medium_dir).where("date IS NOT NULL").select("date", "host").distinct().cache()
    hosts = {}
    for r in parsed.collect():
        hosts.setdefault(datetime.date.fromisoformat(r.date), set()).add(r.host)
    active.store_host_summaries(parsed, tmp_dir)
    days = lambda last, n: set().union(*(hosts.get(last - datetime.timedelta(k), set()) for k in range(n)))
    got = active.active_hosts(active.host_summaries(spark, tmp_dir)).collect()
    assert sorted(r.date for r in got) == sorted(map(str, hosts))
    for r in got:
        for n, estimate in ((7, r.hosts_7d), (30, r.hosts_30d)):
            exact = len(days(datetime.date.fromisoformat(r.date), n))
            assert abs(estimate - exact) <= 0.05 * exact
    # Loading one day again replaces its summary only.
    first, *others = sorted(map(str, hosts))
    active.store_host_summaries(spark.createDataFrame([(first, "h"), (None, "x")], "date STRING, host STRING"), tmp_dir)
    summaries = active.host_summaries(spark, tmp_dir)
    assert active.hosts_between(summaries, first, first) == 1 and summaries.count() == len(hosts)
    assert active.hosts_between(summaries, "1999-01-01", "1999-12-31") == 0
