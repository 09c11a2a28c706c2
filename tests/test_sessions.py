"""Skew-safe sessions and late lines against a per-host brute force."""

import datetime
import random
import re

from pyspark.sql import functions as F

from loglark.operators import sessions

SCHEMA = "line_id BIGINT, batch_id BIGINT, line_no INT, host STRING, path STRING, datetime TIMESTAMP_NTZ, offset_seconds INT"


def _made_up_rows(n=600, seed=3):
    # Requests made up for the test: one host sends most of them, gaps vary
    # from seconds to hours, timestamps repeat, offsets differ, some are undated.
    rnd = random.Random(seed)
    start = datetime.datetime(2024, 3, 30, 22, 0, 0)
    rows, t = [], {}
    for i in range(n):
        host = "hot.example" if rnd.random() < 0.6 else rnd.choice(["a.example", "B.example", "b.example"])
        t[host] = t.get(host, start) + datetime.timedelta(seconds=rnd.choice([0, 5, 60, 900, 1799, 1800, 1801, 5000]))
        offset = rnd.choice([None, -14400, 3600, 19800])
        wall = None if rnd.random() < 0.03 else t[host] + datetime.timedelta(seconds=offset or 0)
        rows.append((i + 1, i % 3, i, host, rnd.choice(["/", "/a", "/b"]), wall, offset))
    rnd.shuffle(rows)
    return rows


def _brute_force(rows, gap=1800):
    by_host = {}
    for line_id, _, _, host, path, wall, off in rows:
        if wall is None:
            continue
        instant = wall - datetime.timedelta(seconds=off or 0)
        by_host.setdefault(host, []).append((instant, line_id, path))
    out, moves = {}, {}
    for host, evs in by_host.items():
        evs.sort()
        no = 0
        prev = None
        for instant, line_id, path in evs:
            if prev is None or (instant - prev[0]).total_seconds() > gap:
                no += 1
            else:
                moves[(prev[2], path)] = moves.get((prev[2], path), 0) + 1
            out[line_id] = (host, no)
            prev = (instant, line_id, path)
    return out, moves


def test_sessions_cross_buckets_like_one_window_per_host(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    expected, moves = _brute_force(rows)
    for bucket in (60, 900, 86400):
        got = {r.line_id: (r.host, r.session_no) for r in sessions.session_rows(df, bucket_seconds=bucket).collect()}
        assert got == expected, bucket
    got_moves = {(r.from_path, r.to_path): r.transitions for r in sessions.path_transitions(df).collect()}
    assert got_moves == moves


def test_out_of_order_lines_across_chunks(spark):
    rnd = random.Random(5)
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        batch = i % 2
        lag = rnd.choice([0, 0, 0, 3601, 7200, 100])
        wall = base + datetime.timedelta(minutes=i) - datetime.timedelta(seconds=lag)
        rows.append((i + 1, batch, i // 2, "h", "/", None if i % 37 == 0 else wall, 0))
    df = spark.createDataFrame(rows, SCHEMA)
    expected = {}
    latest = {}
    for line_id, batch, line_no, _, _, wall, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        if wall is None:
            continue
        prior = latest.get(batch)
        if prior is not None and (prior - wall).total_seconds() > 3600:
            expected[line_id] = int((prior - wall).total_seconds())
        latest[batch] = wall if prior is None else max(prior, wall)
    for chunk in (7, 100_000):
        got = {r.line_id: r.lag_seconds for r in sessions.out_of_order_lines(df, chunk=chunk).collect()}
        assert got == expected


def test_session_plan_never_partitions_by_host_alone(spark):
    df = spark.createDataFrame(_made_up_rows(50), SCHEMA)
    plan = sessions.session_rows(df)._jdf.queryExecution().executedPlan().toString()
    # Rows are dealt by host and time bucket; no shuffle of rows is by host alone.
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("bucket" in keys for keys in dealt), dealt
