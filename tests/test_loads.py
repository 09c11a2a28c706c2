"""Landing files one by one and resuming incremental loads."""

from loglark.plans import duckdb_sql, table_jobs
from loglark.sources import files
from tests.helpers import as_multiset, duckdb_rows


def _expected_ingest(data_dir):
    counts = {}
    for batch, day, n in duckdb_rows(data_dir, duckdb_sql.LANDING_DAY_COUNTS_SQL):
        counts.setdefault(batch, {})[day] = n
    table = {}
    for day, n in duckdb_rows(data_dir, "SELECT nullif(log_date, '') AS d, count(*) FROM processed_logs GROUP BY 1"):
        table[day] = table.get(day, 0) + n
    current, report = {}, []
    order = "SELECT batch_id, batch_name FROM log_batches ORDER BY landed_at, batch_id"
    for batch, name in duckdb_rows(data_dir, order):
        current[name] = batch
        raw = {}
        for b in current.values():
            for day, n in counts.get(b, {}).items():
                raw[day] = raw.get(day, 0) + n
        table.update({day: n for day, n in raw.items() if n > 0})
        report.append((batch, sum(table.values())))
    return report


def _made_up_landings(spark, landings):
    """``log_lines`` and ``log_batches`` of ``(name, days)`` landings made up for the
    test, two of which arrive at a time; a day that is None stands for a line without a record."""
    text = 'h{0} - - [{1}/Jul/2023:01:00:00 +0000] "GET /{0} HTTP/1.1" 200 1'
    lines = [(batch, k, (text.format(batch, day) if day else "no record").encode())
             for batch, (_, days) in enumerate(landings) for k, day in enumerate(days)]
    batches = [(batch, name, f"2023-08-01 00:{batch // 2:02d}:00") for batch, (name, _) in enumerate(landings)]
    return (spark.createDataFrame(lines, "batch_id BIGINT, line_no INT, line BINARY"),
            spark.createDataFrame(batches, "batch_id BIGINT, batch_name STRING, t STRING").selectExpr(
                "batch_id", "batch_name", "cast(t AS TIMESTAMP) AS landed_at"))


def test_files_landed_at_once_keep_their_lines_in_order(spark, tmp_dir, monkeypatch):
    """Lines made up for the test; byte-order marks begin a file, a part of it and a line within."""
    monkeypatch.setattr(files, "PART_LINES", 3)
    texts = ["\ufeffa", "b", "\ufeffc", "\ufeffd", "", "f\re", "g"]
    rows = [(batch, "x.log", k, text.encode()) for k, text in reversed([*enumerate(texts)]) for batch in (1, 2)]
    files.land_files(f"{tmp_dir}/raw", spark.createDataFrame(rows, "batch_id BIGINT, batch_name STRING, line_no INT, line BINARY"))
    back = files.read_landings(spark, f"{tmp_dir}/raw")
    assert as_multiset(back.collect()) == as_multiset([(batch, text) for batch in (1, 2) for text in texts])
    for batch in (1, 2):
        parts = [spark.read.option("lineSep", "\n").text(f"{tmp_dir}/raw/file=x.log/landing={batch}/part={k}").collect() for k in range(3)]
        assert [row.value for part in parts for row in part] == texts


def _made_up_folder(spark, folder):
    """Three landings made up for the test: the second replaces the first and
    lacks two of its days, one of which the earlier table holds."""
    line = '{} - - [{} +0000] "GET /{} HTTP/1.1" 200 1'
    days = {1: ["01/Jul/2023:01:00:00", "02/Jul/2023:01:00:00", "03/Jul/2023:01:00:00"], 2: ["02/Jul/2023:02:00:00"],
            3: ["04/Jul/2023:01:00:00"]}
    rows = [(b * 10 + i, b, i, line.format("h.example", t, b).encode()) for b, times in days.items() for i, t in enumerate(times)]
    spark.createDataFrame(rows, "line_id BIGINT, batch_id BIGINT, line_no INT, line BINARY").write.parquet(
        f"{folder}/log_lines.parquet/landed=1")
    spark.createDataFrame([(1, "a.log", "s", "2023-07-05 00:00:00"), (2, "a.log", "s", "2023-07-06 00:00:00"),
                           (3, "b.log", "s", "2023-07-07 00:00:00")], "batch_id BIGINT, batch_name STRING, server STRING, t STRING").selectExpr(
        "batch_id", "batch_name", "server", "cast(t AS TIMESTAMP) AS landed_at").write.parquet(f"{folder}/log_batches.parquet")
    spark.createDataFrame([("h.example", "-", "-", "GET /old HTTP/1.1", 200, 1, "01/Jul/2023")],
                          "host STRING, identity STRING, `user` STRING, request STRING, status INT, size BIGINT, log_date STRING"
                          ).write.parquet(f"{folder}/processed_logs.parquet")
    return folder


def test_a_file_added_in_a_subfolder_is_loaded(spark, tmp_dir):
    folder = _made_up_folder(spark, tmp_dir)
    assert table_jobs.total_rows(spark, folder).first()[0] == 3
    spark.createDataFrame([(99, 3, 1, b"no record")], "line_id BIGINT, batch_id BIGINT, line_no INT, line BINARY").write.mode("append").parquet(
        f"{folder}/log_lines.parquet/landed=1")
    assert table_jobs.total_rows(spark, folder).first()[0] == 4
