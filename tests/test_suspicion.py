"""Suspicious requests, on logs made up for the test and on the given tables."""

import math
import re

from pyspark.sql import functions as F

from loglark.operators import suspicion
from loglark.operators.joins import join_spread
from loglark.plans import inputs

SCHEMA = "host STRING, method STRING, path STRING, status INT"


def _traits(method, path):
    """The traits of a request, in plain Python."""
    resource = path.split("?")[0].split("#")[0]
    ending = re.search(r"\.([^./]*)\Z", resource)
    found = {("method", method if method and method != path else ""), ("section", re.match("/?[^/]*", resource)[0]),
             ("ending", ending[1].lower() if ending else ""), ("length", str(int(math.log2(len(path) + 1))))}
    found |= {("parameter", name) for name in re.findall("[?&]([^=&#]*)", path)}
    found |= {("sign", c) for c in path if not c.isalnum()}
    return {(kind, value if kind == "length" else re.sub("[0-9]+", "0", value)) for kind, value in found}


def _scores(rows):
    hosts, kinds = {}, {}
    for host, method, path, status in rows:
        for trait in _traits(method, path):
            hosts.setdefault(trait, set()).update([host] if status < 400 else [])
    for (kind, _value), seen in hosts.items():
        total, single = kinds.get(kind, (0, 0))
        kinds[kind] = total + len(seen), single + (len(seen) == 1)
    def bits(trait):
        total, single = kinds[trait[0]]
        return max(0.0, -math.log2(max(len(hosts[trait]), single + 0.5) / (total + 1)))
    return {(method, path): sum(map(bits, _traits(method, path))) for _host, method, path, _status in rows}


def _log():
    rows = [(f"h{k % 40}", "GET", f"/news/{k % 7}.html?page={k}", 200) for k in range(300)]
    rows += [(f"h{k}", "POST", "/news/add", 200) for k in range(9)] + [("h1", None, "", 200), ("h2", "/", "/", 200)]
    # One scanner asks often, and is refused; another host was served something odd once.
    rows += [("scan", "GET", "/cgi-bin/x.cgi", 404)] * 50 + [("h3", "GET", "/news/1.html?id=%27--", 200)]
    return rows


def test_scores_equal_those_of_plain_python(spark):
    rows = _log()
    got = suspicion.suspicious_requests(spark.createDataFrame(rows, SCHEMA), ordinary_share=0.0).collect()
    want = _scores(rows)
    least = min(round(want[method, path], 1) for _h, method, path, status in rows if status < 400)
    assert {(r.method, r.path) for r in got} == {key for key, score in want.items() if round(score, 1) > least}
    assert all(abs(r.score - want[r.method, r.path]) < 0.051 for r in got)
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_a_busy_scanner_stays_suspicious(spark):
    got = suspicion.suspicious_requests(spark.createDataFrame(_log(), SCHEMA), ordinary_share=0.99).collect()
    scan = next(r for r in got if r.path == "/cgi-bin/x.cgi")
    assert (scan.requests, scan.refused, scan.hosts) == (50, 50, 1) and scan.reason in ("section /cgi-bin", "ending cgi")
    assert not any(r.path.startswith("/news/") and "page" in r.path for r in got)


def test_logs_without_served_requests_give_no_rows(spark):
    for rows in ([], [("h", "GET", "/x", 404)]):
        assert suspicion.suspicious_requests(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_known_probes_rank_high_in_the_given_log(spark, data_root):
    parsed = inputs.parsed(spark, f"{data_root}/sf0.1")
    probe = F.col("path").rlike(r"^/(?:wp-login\.php|xmlrpc\.php|\.env|cgi-bin/|phpmyadmin/)")
    known = {tuple(r) for r in parsed.where(probe).select("method", "path").distinct().collect()}
    found = {(r.method, r.path) for r in suspicion.suspicious_requests(parsed).collect()}
    assert known and len(known & found) >= 0.95 * len(known)
    assert len(found) < 0.03 * parsed.select("method", "path").distinct().count()


def test_spread_joins_equal_plain_ones(spark):
    rows = spark.createDataFrame([("hot", k) for k in range(200)] + [("b", 1), ("c", 2), (None, 3), ("b", 1)], "k STRING, v INT")
    small = spark.createDataFrame([("hot", 1), ("b", 2), (None, 3)], "k STRING, w INT")
    for how in ("inner", "left", "left_semi"):
        assert sorted(map(str, join_spread(rows, small, ["k"], how).collect())) == sorted(map(str, rows.join(small, ["k"], how).collect()))
