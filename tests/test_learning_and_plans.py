"""Held-out accuracy of the bot classifier, and the shape of the main plans."""

import datetime

from pyspark.sql import functions as F

from loglark.operators import analyses, hosts, timeseries
from loglark.plans import inputs
from loglark.sources import tables
from tests.helpers import plan_text, scan_metadata


def test_bot_classifier_held_out_accuracy(spark, data_root):
    features = hosts.materialised_features(inputs.parsed(spark, f"{data_root}/sf0.1"))
    labels = tables.host_labels(spark, f"{data_root}/sf0.1")
    accuracies = [hosts.train_bot_classifier(features, labels, holdout=fold)[1] for fold in range(5)]
    assert min(accuracies) >= 0.9, accuracies
    model, _ = hosts.train_bot_classifier(features, labels)
    scored = hosts.score_hosts(model, features)
    assert scored.count() == features.count()
    assert scored.where((F.col("p_automated") < 0) | (F.col("p_automated") > 1)).count() == 0


def test_parse_runs_in_the_jvm_and_prunes_columns(spark, small_dir):
    parsed = inputs.parsed(spark, small_dir)
    plan = plan_text(analyses.top_paths(parsed))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "TakeOrderedAndProject" in plan
    # The record pattern appears once (no pushed filter re-evaluating it), and a
    # query on paths never parses the time.
    assert plan.count("(\\d{3}) (\\S+)") == 1
    assert "try_make_timestamp_ntz" not in plan
    dated = plan_text(analyses.requests_per_day(parsed))
    assert dated.count("(\\d{3}) (\\S+)") == 1 and dated.count("try_make_timestamp_ntz") == 1
    meta = scan_metadata(parsed.select("host"))
    assert "line_no" not in meta.split("ReadSchema")[1]


def test_clean_lines_are_sorted_and_the_folder_is_new(spark, small_dir, tmp_dir):
    import pytest
    from loglark.plans import table_jobs

    import glob

    out = f"{tmp_dir}/clean"
    back = [r.line for r in table_jobs.clean_access_logs(spark, small_dir, out).collect()]
    written = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, "rb") as fh:
            written += fh.read().decode("utf-8").split("\n")[:-1]
    assert written == sorted(written, key=lambda s: s.encode("utf-8"))
    assert len(written) == len(set(written)) and sorted(back) == sorted(written)
    with pytest.raises(Exception):
        table_jobs.clean_access_logs(spark, small_dir, out)


def test_csv_export_round_trips(spark, tmp_dir):
    from loglark.sources import files

    # Values made up for the test: commas, quotes, spaces, empty and NULL.
    rows = [("a,b", 3), ('say "x"', 2), ("  padded  ", 1), ("", 0), (None, 4)]
    df = spark.createDataFrame(rows, "host STRING, total_requests BIGINT").orderBy("total_requests")
    files.export_csv(df, f"{tmp_dir}/out")
    back = files.read_csv_export(spark, f"{tmp_dir}/out", "host STRING, total_requests BIGINT").collect()
    assert sorted(tuple(r) for r in back if r.host) == sorted(r for r in rows if r[0])
    import glob

    parts = glob.glob(f"{tmp_dir}/out/*.csv")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    assert text == 'host,total_requests\n"",0\n  padded  ,1\n"say ""x""",2\n"a,b",3\n,4\n'


def test_forecast_foretells_a_series_it_has_not_seen(spark, monkeypatch):
    """Eight weeks made up for the test, growing by 1% a day and quiet at weekends."""
    start = datetime.date(2023, 5, 1)
    days = [start + datetime.timedelta(k) for k in range(70)]
    counts = [round(1000 * 1.01**k * (0.5 if day.weekday() > 4 else 1)) for k, day in enumerate(days)]
    known = spark.createDataFrame([(str(day), n) for day, n in list(zip(days, counts))[:56]], "date STRING, requests BIGINT")
    monkeypatch.setattr(timeseries, "daily_counts", lambda parsed: known)
    got = timeseries.traffic_forecast(known, 14).orderBy("date").collect()
    assert [r.date for r in got] == [str(day) for day in days[56:]]
    assert all(abs(r.forecast_requests - n) < 0.02 * n and r.lower <= r.forecast_requests <= r.upper for r, n in zip(got, counts[56:]))


def test_clusters_follow_behaviour(spark):
    """Three kinds of hosts made up for the test, each with features of its own."""
    rows = [(f"h{k}", 10, *[float((k % 3 + 1) * (i % 3 == k % 3)) + 0.01 * (k % 5) for i in range(len(hosts.FEATURE_COLUMNS))])
            for k in range(60)]
    features = spark.createDataFrame(rows, ["host", "requests", *hosts.FEATURE_COLUMNS])
    got = hosts.cluster_hosts(features, k=3).collect()
    kinds = {(int(r.host[1:]) % 3, r.cluster) for r in got}
    assert len(got) == 60 and len(kinds) == 3 and len({cluster for _kind, cluster in kinds}) == 3
    assert all(0 <= r.distance_to_centre < 1 for r in got)


def test_host_features_parse_each_line_once(spark, tmp_dir):
    """Requests made up for the test; each row that is computed leaves a count."""
    from loglark.operators.parse import parse_records

    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    line = "concat('h', id % 3, ' - - [0', 1 + id % 2, '/Jul/2023:01:00:00 +0000] \"GET /', id % 4, ' HTTP/1.1\" 200 5')"
    texts = spark.range(12).selectExpr("id AS line_id", "id AS batch_id", "0 AS line_no", f"{line} AS text")
    features = hosts.host_features(parse_records(texts.mapInPandas(counted, texts.schema))).collect()
    assert sorted((r.host, r.requests, r.path_diversity, r.days_active_ratio) for r in features) == [
        (f"h{k}", 4, 1.0, 1.0) for k in range(3)]
    assert computed.value == 12
