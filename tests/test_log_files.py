"""Plain log files of any name, and sums over odd or very many lines."""

import datetime
import io
import os

import pytest
from pyspark.sql import functions as F

from loglark.operators import analyses, graph, timeseries
from loglark.plans import log_files
from loglark.sources import files

# A line made up for the test.
LINE = 'h{}.example - - [0{}/Jul/2023:01:00:00 +0000] "GET /{} HTTP/1.1" {} 10'


def test_files_of_any_name_are_analysed(spark, tmp_dir):
    names = {"_x.log": "a", "a[1].log": "a", ".dot é.log": "b", "plain.log": "c"}

    os.makedirs(f"{tmp_dir}/logs/sub")
    for k, (name, path) in enumerate(names.items()):
        folder = f"{tmp_dir}/logs/sub" if k == 3 else f"{tmp_dir}/logs"
        with open(f"{folder}/{name}", "wb") as out:
            out.write(("\ufeff" + LINE.format(k, k + 1, path, 404) + "\r\nnot a record\n" + LINE.format(k, k + 1, path, 200)).encode())
    result, parsed = log_files.analyse_log_files(spark, f"{tmp_dir}/logs", f"{tmp_dir}/out", n=2)
    assert parsed == 8
    got = {(r.analysis, r.position): (r.item, r.value) for r in result.collect()}
    assert got["top_paths", 1] == ("/a", 4.0) and got["top_paths", 2] == ("/b", 2.0) and ("top_paths", 3) not in got
    assert got["count_404s", 1] == (None, 4.0) and got["requests_per_day", 4] == ("2023-07-04", 2.0)
    csv = files.read_csv_export(spark, f"{tmp_dir}/out/top_hosts", "host STRING, total_requests BIGINT").collect()
    assert [tuple(r) for r in csv] == [("h0.example", 2), ("h1.example", 2)]
    assert log_files.parse_log_files(spark, f"{tmp_dir}/logs/a[1].log").count() == 2


def test_files_in_hidden_folders_are_read_once(spark, tmp_dir):
    names = ["_old/a.log", ".x/deep/b.log", "_part=1/c.log", "d.log", "_metadata.log", ".x/_e.log", "sub/f.log", "_empty/g.log"]
    for k, name in enumerate(names):
        os.makedirs(os.path.dirname(f"{tmp_dir}/logs/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/logs/{name}", "w") as out:
            out.write("" if "empty" in name else LINE.format(k, 1, name, 200) + "\n")
    got = log_files.parse_log_files(spark, f"{tmp_dir}/logs").collect()
    assert sorted(r.path for r in got) == sorted(f"/{name}" for name in names[:-1])
    assert log_files.parse_log_files(spark, f"{tmp_dir}/logs/.x").count() == 2
    assert log_files.parse_log_files(spark, f"{tmp_dir}/logs/.x/_e.log").count() == 1


def test_one_large_file_is_read_by_several_tasks(spark, tmp_dir):
    lines = [b"\xef\xbb\xbffirst", b"", b"x" * 700, *(b"line %d" % k for k in range(300)), b"\r", b"no line feed at the end"]
    with open(f"{tmp_dir}/_x.log", "wb") as out:
        out.write(b"\n".join(lines))
    read = files.read_log_files(spark, tmp_dir, split_bytes=100).select("text", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.text for r in read) == sorted(["first", *(line.decode().removesuffix("\r") for line in lines[1:])])
    assert len({r.task for r in read}) > 5


def test_many_small_files_are_read_by_few_tasks(spark, tmp_dir):
    for k in range(60):
        with open(f"{tmp_dir}/_{k}.log", "w") as out:
            out.write(f"first of {k}\nlast of {k}\n")
    expected = sorted(f"{place} of {k}" for k in range(60) for place in ("first", "last"))
    for lines in (files.read_log_files(spark, tmp_dir), files.read_placed_lines(spark, tmp_dir)):
        assert sorted(r.text for r in lines.collect()) == expected
        assert lines.select(F.spark_partition_id()).distinct().count() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_ranges_give_every_line_once(block):
    for text in (b"", b"\n", b"a", b"a\n", b"\n\na\nbb\n\nccc", b"abcdefghij\nk\n"):
        expected = text.split(b"\n")[: -1 if text.endswith(b"\n") or not text else None]
        for width in range(1, len(text) + 2):
            ranges = [files.lines_in_range(io.BytesIO(text), start, start + width, block) for start in range(0, len(text), width)]
            assert [line for found in ranges for lines in found for line in lines] == expected


def test_sizes_near_the_largest_do_not_stop_a_job(spark):
    largest = 2**63 - 1
    rows = spark.createDataFrame([("h", "2023-07-01", 1, largest), ("h", "2023-07-01", 1, largest), ("i", "2023-07-01", 1, 5)],
                                 "host STRING, date STRING, datetime INT, size BIGINT")
    assert [tuple(r) for r in analyses.bytes_by_host(rows).collect()] == [("h", 2, None), ("i", 1, 5)]
    assert analyses.bytes_per_day(rows).first().total_bytes is None
    assert {r.bucket: r.total_bytes for r in analyses.size_histogram(rows).collect()} == {62: None, 2: 5}


def test_anomalies_among_billions_of_requests(spark, monkeypatch):
    start = datetime.date(2023, 7, 1)
    counts = [10**9 + k % 3 for k in range(8)] + [2 * 10**9]
    daily = spark.createDataFrame([(str(start + datetime.timedelta(k)), n) for k, n in enumerate(counts)], "date STRING, requests BIGINT")
    monkeypatch.setattr(timeseries, "daily_counts", lambda parsed: daily)
    assert [r.date for r in timeseries.anomalous_days(daily).collect()] == ["2023-07-09"]


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src STRING, dst STRING").withColumn("weight", F.lit(1.0))
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, max_iter=2)
