"""Warehouse storage: day replacement, bucketing and text round trips."""

import os

import pytest
from pyspark.sql import functions as F

from loglark.operators.parse import raw_records, warehouse_rows
from loglark.sources import files, warehouse
from loglark.sources.scratch import unique_name
from tests.helpers import plan_text, scan_metadata

# Lines made up for the test (three days, a duplicate, odd sizes).
LINES = [
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'b.example id bob [01/Jul/1995:09:00:00 -0400] "POST /x HTTP/1.1" 200 300',
    'b.example - - [02/Jul/1995:10:00:00 -0400] "GET /gone HTTP/1.0" 404 -',
    'b.example - - [02/Jul/1995:10:00:00 -0400] "GET /gone HTTP/1.0" 404 0',
    'c.example - - [31/Jul/1995:23:30:00 -0400] "GET /y" 200 50',
    'c.example - - [01/Aug/1995:08:00:00] "/only" 400 10',
]


def _rows(spark, lines):
    texts = spark.createDataFrame([(t,) for t in lines], "text STRING")
    return warehouse_rows(raw_records(texts))


def _per_day(spark, name):
    return {r.log_date: r["count"] for r in spark.table(name).groupBy("log_date").count().collect()}


@pytest.mark.parametrize("storage", ["parquet", "text"])
def test_reload_scenarios(spark, tmp_dir, storage):
    name = unique_name("wh")
    warehouse.create_processed_table(spark, name, f"{tmp_dir}/{name}", storage)
    raw_dir = f"{tmp_dir}/raw"

    def land(batch, lines):
        df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(lines)], "line_no INT, line BINARY")
        files.land_file(raw_dir, batch, df)
        rows = warehouse_rows(raw_records(files.read_raw_directory(spark, raw_dir)))
        warehouse.load_processed_table(spark, name, rows)

    land("one", LINES[0:4])
    assert _per_day(spark, name) == {"01/Jul/1995": 3, "02/Jul/1995": 1}
    land("one", LINES[0:4])
    assert _per_day(spark, name) == {"01/Jul/1995": 3, "02/Jul/1995": 1}
    land("two", LINES[4:6])
    assert _per_day(spark, name) == {"01/Jul/1995": 3, "02/Jul/1995": 2, "31/Jul/1995": 1}
    land("one", LINES[6:7])
    # 01/Jul stays although no raw line has that day: only present days are replaced.
    assert _per_day(spark, name) == {"01/Jul/1995": 3, "02/Jul/1995": 1, "31/Jul/1995": 1, "01/Aug/1995": 1}


def test_text_table_round_trips_values(spark, tmp_dir):
    name = unique_name("wh")
    warehouse.create_processed_table(spark, name, f"{tmp_dir}/{name}", "text")
    schema = "host STRING, identity STRING, `user` STRING, request STRING, status INT, size BIGINT, log_date STRING"
    # Values made up for the test: tabs, quotes, backslashes, white space,
    # empty strings and NULLs.
    rows = [
        ("h1", "-", "-", 'say "hi"\tthere', 200, 1, "01/Jul/1995"),
        ("h2", "", "-", "back\\slash end ", 404, None, "01/Jul/1995"),
        ("h3", "-", None, "", 200, 0, "02/Jul/1995"),
        (" h4 ", "-", "-", "a,b;c", None, 5, None),
        ("\ufeffh5", "-", "-", "GET / HTTP/1.1", 200, 7, "03/Jul/1995"),
        ("h6", "\\N", "\\", "GET /a\rb\\r \\b\\\\n", 200, 7, "03/Jul/1995"),
    ]
    warehouse.load_processed_table(spark, name, spark.createDataFrame(rows, schema))
    back = [tuple(r) for r in warehouse.warehouse_table(spark, name).collect()]
    assert set(back) == set(rows) and len(back) == len(rows)


def test_refuses_a_table_without_day_replacement(spark, tmp_dir):
    name = unique_name("plain")
    spark.sql(
        f"CREATE TABLE {name} (host STRING, identity STRING, `user` STRING, request STRING, status INT, "
        f"size BIGINT, log_date STRING) USING parquet PARTITIONED BY (log_date) LOCATION '{tmp_dir}/{name}'"
    )
    with pytest.raises(ValueError):
        warehouse.load_processed_table(spark, name, _rows(spark, LINES))


def test_buckets_and_day_partitions(spark, tmp_dir):
    name = unique_name("wh")
    warehouse.create_processed_table(spark, name, f"{tmp_dir}/{name}")
    warehouse.load_processed_table(spark, name, _rows(spark, LINES))
    day_dirs = [d for d in os.listdir(f"{tmp_dir}/{name}") if d.startswith("log_date=")]
    assert "log_date=01%2FJul%2F1995" in day_dirs
    # Aggregating by host reads the buckets without a shuffle.
    assert "Exchange" not in plan_text(spark.table(name).groupBy("host").count())
    assert "SelectedBucketsCount: 8 out of 8" in scan_metadata(spark.table(name).groupBy("host").count())
    # A day filter prunes partitions.
    assert "(log_date#" in scan_metadata(spark.table(name).where(F.col("log_date") == "01/Jul/1995")).split(
        "PartitionFilters -> ")[1].split("]")[0]


def test_a_hot_day_and_bucket_is_written_by_several_tasks(spark, tmp_dir):
    name = unique_name("wh")
    warehouse.create_processed_table(spark, name, f"{tmp_dir}/{name}")
    # Made-up rows of one host on one day, hard to compress.
    rows = spark.range(0, 40_000, 1, 8).selectExpr(
        "'hot.example' AS host", "'-' AS identity", "'-' AS user", "sha2(cast(id AS STRING), 512) AS request",
        "200 AS status", "id AS size", "'01/Jul/1995' AS log_date")
    small = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(small, "256k")
    try:
        warehouse.load_processed_table(spark, name, rows)
    finally:
        spark.conf.unset(small)
    day = f"{tmp_dir}/{name}/log_date=01%2FJul%2F1995"
    assert len([f for f in os.listdir(day) if f.startswith("part-")]) > 1
    assert spark.table(name).count() == 40_000


def test_a_writing_task_sorts_a_bounded_part_of_the_rows(spark, tmp_dir, monkeypatch):
    name, setting = unique_name("wh"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    warehouse.create_processed_table(spark, name, f"{tmp_dir}/{name}")
    # Made-up rows of one host on one day, hard to compress.
    rows = spark.range(0, 40_000, 1, 8).selectExpr(
        "'hot.example' AS host", "'-' AS identity", "'-' AS user", "sha2(cast(id AS STRING), 512) AS request",
        "200 AS status", "id AS size", "'01/Jul/1995' AS log_date")
    before = spark.conf.get(setting)
    monkeypatch.setattr(warehouse, "WRITE_BYTES", 256 << 10)
    warehouse.load_processed_table(spark, name, rows)
    assert spark.table(name).select("_metadata.file_path").distinct().count() > 1
    assert spark.table(name).count() == 40_000 and spark.conf.get(setting) == before


def test_a_lasting_table_keeps_days_loaded_before(spark, small_dir, tmp_dir):
    from loglark.plans import table_jobs

    name = unique_name("lasting")
    first = table_jobs.load_processed_logs(spark, small_dir, name=name).count()
    # A made-up line of a day that no other load holds.
    warehouse.load_processed_table(spark, name, _rows(spark, LINES[:1]))
    assert table_jobs.load_processed_logs(spark, small_dir, name=name).count() == first + 1


def test_rows_without_host_and_day_are_written_by_several_tasks(spark, tmp_dir):
    table = unique_name("undated")
    warehouse.create_processed_table(spark, table, f"{tmp_dir}/table")
    columns = "host STRING, identity STRING, `user` STRING, request STRING, status INT, size BIGINT, log_date STRING"
    rows = spark.createDataFrame([(None,) * 7] * 400, columns).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warehouse.load_processed_table(spark, table, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.table(table).where("host IS NULL AND log_date IS NULL").count() == 400
    assert spark.table(table).select("_metadata.file_path").distinct().count() > 1


def test_comparing_the_table_with_the_log_reads_bounded_parts(spark, small_dir, monkeypatch):
    from loglark.operators import warehouse_analyses
    from loglark.plans import table_jobs

    compare, seen = warehouse_analyses.reconcile_days, []

    def watched(table, logged):
        days = compare(table, logged)
        seen.append((scan_metadata(days), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        return days

    monkeypatch.setattr(warehouse_analyses, "reconcile_days", watched)
    monkeypatch.setattr(warehouse, "TASK_ROWS", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    result = table_jobs.reconcile_warehouse(spark, small_dir)
    rows = result.agg(F.sum("warehouse_rows")).first()[0]
    # A bucketed read would leave each of 8 tasks an eighth of the table.
    assert "SelectedBucketsCount" not in seen[0][0] and seen[0][1] == rows // 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
