"""Stream jobs restart from their checkpoints without loss or repeats."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loglark.operators.parse import parse_records
from loglark.operators.sessions import with_instant
from loglark.sources import landings, tables
from loglark.streaming import jobs


def test_parse_and_counts_survive_restarts(spark, small_dir, tmp_dir):
    lines = tables.log_lines(spark, small_dir).select("line_id", "batch_id", "line_no", "line")
    batch_ids = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    source, table, counts = f"{tmp_dir}/source", f"{tmp_dir}/table", f"{tmp_dir}/counts"
    for batch in batch_ids:
        lines.where(lines.batch_id == batch).write.mode("append").parquet(source)
        jobs.start_parse_to_table(spark, source, table, f"{tmp_dir}/ck1").awaitTermination()
        jobs.start_requests_per_day(spark, source, counts, f"{tmp_dir}/ck2").awaitTermination()
    # A restart with nothing new adds nothing.
    jobs.start_parse_to_table(spark, source, table, f"{tmp_dir}/ck1").awaitTermination()
    parsed = parse_records(landings.decode_lines(lines))
    got = spark.read.parquet(table)
    assert got.count() == parsed.count()
    assert got.select("line_id").distinct().count() == got.count()
    expected = {r.date: r["count"] for r in parsed.where("date IS NOT NULL").groupBy("date").count().collect()}
    latest = jobs.read_latest_counts(spark, counts, "date STRING, count BIGINT")
    assert {r.date: r["count"] for r in latest.collect()} == expected
    assert len([name for name in os.listdir(counts) if name.startswith("turn=")]) == 2


def test_a_stream_stopped_within_a_batch_counts_every_line_once(spark, small_dir, tmp_dir, monkeypatch):
    lines = tables.log_lines(spark, small_dir).select("line_id", "batch_id", "line_no", "line")
    source, counts = f"{tmp_dir}/source", f"{tmp_dir}/counts"
    start = lambda: jobs.start_status_per_hour(spark, source, counts, f"{tmp_dir}/ck").awaitTermination()
    result = lambda: {tuple(r) for r in jobs.read_latest_counts(spark, counts, "window_start TIMESTAMP_NTZ, status INT, requests BIGINT").collect()}
    assert result() == set()
    lines.where("line_id % 2 = 0").write.parquet(source)
    start()
    before = result()
    lines.where("line_id % 2 = 1").write.mode("append").parquet(source)
    write = jobs._write_epoch

    def stopping(out_dir):
        def stopped(batch, epoch_id):
            write(out_dir)(batch.limit(3), epoch_id)
            raise InterruptedError
        return stopped

    monkeypatch.setattr(jobs, "_write_epoch", stopping)
    with pytest.raises(StreamingQueryException):
        start()
    monkeypatch.setattr(jobs, "_write_epoch", write)
    start()
    rows = with_instant(parse_records(landings.decode_lines(lines))).where("instant IS NOT NULL")
    exact = rows.groupBy(F.date_trunc("hour", "instant").cast("timestamp_ntz").alias("w"), "status").count().collect()
    assert result() == {tuple(r) for r in exact} != before


def test_counts_are_not_computed_by_the_task_that_writes_them(spark, tmp_dir):
    def with_task(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    batch = spark.range(0, 8, numPartitions=4).mapInPandas(with_task, "id BIGINT, task BIGINT")
    jobs._write_epoch(tmp_dir)(batch, 0)
    written = spark.read.parquet(f"{tmp_dir}/turn=0")
    assert written.count() == 8 and written.select("task").distinct().count() == 4
    assert len(written.inputFiles()) == 1
