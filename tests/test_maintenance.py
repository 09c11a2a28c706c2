"""Compacting crowded days, cleaning landings one after another, and exports."""

import pytest

from loglark.operators.warehouse_analyses import slow_day_partitions
from loglark.plans import cleaning, maintenance, named
from loglark.sources import landings, tables, warehouse
from loglark.sources.scratch import unique_name
from loglark.operators.clean import clean_records
from tests.helpers import as_multiset, plan_text

ROWS = "host STRING, identity STRING, `user` STRING, request STRING, status INT, size BIGINT, log_date STRING"


@pytest.fixture()
def crowded(spark, tmp_dir):
    """A table made up for the test: one day and the undated rows came in three parts."""
    table = unique_name("crowded")
    warehouse.create_processed_table(spark, table, f"{tmp_dir}/table")
    for part in range(3):
        rows = [(f"h{k}", "-", "-", f"GET /{part}", 200, k, "01/May/2023") for k in range(20)] * 2 + [(None,) * 7]
        rows += [("calm", "-", "-", "GET /", 200, 1, "02/May/2023")] * (part == 0)
        spark.createDataFrame(rows, ROWS).write.insertInto(table)
    return table


def _files(spark, table):
    return {r.log_date: r.files for r in slow_day_partitions(spark.table(table)).collect()}


def test_crowded_days_are_rewritten_and_others_left_alone(spark, crowded, tmp_dir):
    rows, before = as_multiset(spark.table(crowded).collect()), _files(spark, crowded)
    calm = spark.table(crowded).where("host = 'calm'").select("_metadata.file_path").first()
    report = {r.log_date: r for r in maintenance.compact_days(spark, crowded, f"{tmp_dir}/journal").collect()}
    assert as_multiset(spark.table(crowded).collect()) == rows
    assert {d: (r.files_before, r.files_after, r.rewritten) for d, r in report.items()} == {
        d: (n, _files(spark, crowded)[d], n > 8) for d, n in before.items()}
    assert before["01/May/2023"] > 8 >= report["01/May/2023"].files_after
    assert sum(r.row_count for r in report.values()) == len(rows)
    assert spark.table(crowded).where("host = 'calm'").select("_metadata.file_path").first() == calm
    assert not any(r.rewritten for r in maintenance.compact_days(spark, crowded, f"{tmp_dir}/journal").collect())


def test_a_compaction_stopped_midway_loses_no_row(spark, crowded, tmp_dir, monkeypatch):
    rows = as_multiset(spark.table(crowded).collect())
    replace = maintenance._replace_days

    def stopped(spark, table, *_):
        warehouse.clear_day(spark, table, "01/May/2023")
        raise InterruptedError

    monkeypatch.setattr(maintenance, "_replace_days", stopped)
    with pytest.raises(InterruptedError):
        maintenance.compact_days(spark, crowded, f"{tmp_dir}/journal")
    assert spark.table(crowded).count() < len(rows)
    monkeypatch.setattr(maintenance, "_replace_days", replace)
    maintenance.compact_days(spark, crowded, f"{tmp_dir}/journal")
    assert as_multiset(spark.table(crowded).collect()) == rows and max(_files(spark, crowded).values()) <= 8


def test_crowded_days_are_copied_without_shuffling_the_table(spark, crowded, tmp_dir, monkeypatch):
    plans, on_days = [], maintenance._on_days
    monkeypatch.setattr(maintenance, "_on_days", lambda *given: plans.append(plan_text(on_days(*given))) or on_days(*given))
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        maintenance.compact_days(spark, crowded, f"{tmp_dir}/journal")
    finally:
        spark.conf.set(size, before)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_cleaning_by_landing_equals_a_full_clean(spark, small_dir, tmp_dir, monkeypatch):
    lines, batches = tables.log_lines(spark, small_dir), tables.log_batches(spark, small_dir)
    write = cleaning._write_records

    def stopped(records, path):
        write(records, path)
        raise InterruptedError

    monkeypatch.setattr(cleaning, "_write_records", stopped)
    with pytest.raises(InterruptedError):
        cleaning.clean_landings(spark, lines, batches, tmp_dir)
    assert cleaning.cleaned_records(spark, tmp_dir).count() == 0
    monkeypatch.setattr(cleaning, "_write_records", write)
    assert cleaning.clean_landings(spark, lines, batches, tmp_dir) == batches.count()
    assert cleaning.clean_landings(spark, lines, batches, tmp_dir) == 0
    got = cleaning.cleaned_records(spark, tmp_dir).select("line")
    assert as_multiset(got.collect()) == as_multiset(clean_records(landings.decode_lines(lines)).collect())


def test_records_that_begin_with_a_byte_order_mark_survive(spark, tmp_dir):
    """Landings made up for the test; the second only repeats the first."""
    line = '\ufeffh - - [01/Jul/2023:01:00:00 +0000] "GET / HTTP/1.1" 200 -'.encode()
    lines = spark.createDataFrame([(k, k, 0, line) for k in (1, 2)], "line_id BIGINT, batch_id BIGINT, line_no INT, line BINARY")
    batches = spark.sql("SELECT id AS batch_id, timestamp_seconds(id) AS landed_at FROM range(1, 3)")
    for landed in (1, 2):
        assert cleaning.clean_landings(spark, lines, batches.where(f"batch_id <= {landed}"), tmp_dir) == 1
    assert [tuple(r) for r in cleaning.cleaned_records(spark, tmp_dir).collect()] == [
        ("\ufeffh\t-\t-\t01/Jul/2023:01:00:00 +0000\tGET / HTTP/1.1\t200\t0", 1)]


def test_many_small_landings_are_cleaned_into_few_files(spark, tmp_dir):
    """Landings made up for the test; each gives one record of its own."""
    lines = spark.range(200).selectExpr("id AS line_id", "id AS batch_id", "0 AS line_no", """
        cast(concat('h', id, ' - - [01/Jul/2023:01:00:00 +0000] "GET / HTTP/1.1" 200 -') AS BINARY) AS line""")
    batches = lines.selectExpr("batch_id", "timestamp_seconds(batch_id) AS landed_at")
    assert cleaning.clean_landings(spark, lines, batches, tmp_dir) == 200
    got = cleaning.cleaned_records(spark, tmp_dir).collect()
    assert sorted((r.batch_id, r.line.split("\t")[0]) for r in got) == [(k, f"h{k}") for k in range(200)]
    assert len(spark.read.option("recursiveFileLookup", "true").text(f"{tmp_dir}/records").inputFiles()) < 50


def test_any_query_is_exported_with_its_own_columns(spark, tmp_dir):
    query = "SELECT * FROM VALUES (2, ' a,\"b\"\n', 1.5D), (1, '', NULL), (3, NULL, 0D) AS t(k, text, `a b`) ORDER BY k"
    got = named.export_analysis(spark, query, f"{tmp_dir}/export")
    assert [tuple(r) for r in got.collect()] == [(1, "", None), (2, ' a,"b"\n', 1.5), (3, None, 0.0)]
    assert got.columns == ["k", "text", "a b"]
