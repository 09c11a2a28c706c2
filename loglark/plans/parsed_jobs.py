"""Jobs over the parsed log of the current landings."""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators import active, analyses, approx, graph, hosts, privacy, referrals, sessions, suspicion, timeseries
from loglark.operators.parse import parsed_log
from loglark.plans.inputs import parsed, texts
from loglark.sources import tables
from loglark.sources.scratch import scratch_path

DEFAULT_HOST = "gw-relay-01.proxy.northwind.example"


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column parsed log: fields, wall-clock time, day, month, request parts."""
    return parsed_log(texts(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return analyses.top_paths(parsed(spark, data_dir), n)


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.requests_per_day(parsed(spark, data_dir))


def unique_hosts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.unique_hosts_per_month(parsed(spark, data_dir))


def count_404s(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.count_status(parsed(spark, data_dir), 404, "total_404s")


def top_hosts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return analyses.top_hosts(parsed(spark, data_dir), n)


def avg_size_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_size_by_status(parsed(spark, data_dir))


def requests_with_status(spark: SparkSession, data_dir: str, code: int = 404) -> DataFrame:
    return analyses.requests_with_status(parsed(spark, data_dir), code)


def host_history(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    return analyses.host_history(parsed(spark, data_dir), host)


def top_resources(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return analyses.top_resources(parsed(spark, data_dir), n)


def bytes_by_host(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return analyses.bytes_by_host(parsed(spark, data_dir), n)


def method_protocol_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.method_protocol_mix(parsed(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.size_histogram(parsed(spark, data_dir))


def requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.requests_per_hour(parsed(spark, data_dir))


def status_class_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.status_class_per_day(parsed(spark, data_dir))


def bytes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.bytes_per_day(parsed(spark, data_dir))


def top_404_paths(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return analyses.top_404_paths(parsed(spark, data_dir), n)


def error_rate_per_host(spark: SparkSession, data_dir: str, min_requests: int = 100) -> DataFrame:
    return analyses.error_rate_per_host(parsed(spark, data_dir), min_requests)


def top_paths_per_day(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return analyses.top_paths_per_day(parsed(spark, data_dir), n)


def unique_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.unique_hosts_per_day(parsed(spark, data_dir))


def new_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.new_hosts_per_day(parsed(spark, data_dir))


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.host_activity(parsed(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hour_of_day_profile(parsed(spark, data_dir))


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.peak_minute_per_day(parsed(spark, data_dir))


def rolling_7day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_7day_requests(parsed(spark, data_dir))


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.anomalous_days(parsed(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.traffic_rollup(parsed(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    return timeseries.traffic_forecast(parsed(spark, data_dir), horizon_days)


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.host_sessions(parsed(spark, data_dir))


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessions_per_day(parsed(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.peak_concurrent_visits(parsed(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.path_transitions(parsed(spark, data_dir))


def path_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of paths over session transitions between different paths."""
    moves = sessions.path_transitions(parsed(spark, data_dir)).where(F.col("from_path") != F.col("to_path"))
    edges = moves.select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                         F.col("transitions").cast("double").alias("weight"))
    return graph.pagerank(edges).select(F.col("node").alias("path"), "rank")


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.out_of_order_lines(parsed(spark, data_dir))


def approx_unique_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_hosts_per_day(parsed(spark, data_dir))


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_paths(parsed(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_size_quantiles(parsed(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return hosts.label_coverage(tables.host_labels(spark, data_dir), parsed(spark, data_dir))


def host_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled hosts (a fifth held out by hash) and score every host."""
    features = hosts.materialised_features(parsed(spark, data_dir))
    model, _accuracy = hosts.train_bot_classifier(features, tables.host_labels(spark, data_dir))
    return hosts.score_hosts(model, features)


def host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host behaviour features (request mix, statuses, resource kinds,
    hours, request timing) that feed bot scoring and clustering."""
    return hosts.host_features(parsed(spark, data_dir))


def host_clustering(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return hosts.cluster_hosts(hosts.materialised_features(parsed(spark, data_dir)), k)


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.host_retention(parsed(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.entry_exit_pages(parsed(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return referrals.top_agents(texts(spark, data_dir), n)


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.referrer_domains(texts(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.broken_links(texts(spark, data_dir))


def suspicious_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that look like attacks or probes, the most suspicious first."""
    return suspicion.suspicious_requests(parsed(spark, data_dir))


@lru_cache(maxsize=1)
def _one_time_key() -> bytes:
    return secrets.token_bytes(32)


def anonymised_log(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The parsed log with pseudonyms under a secret ``key``, else under the
    text in the environment variable PSEUDONYM_KEY. Without either, a new random
    key serves this process: its exports join each other, but no later ones."""
    key = key or os.environ.get("PSEUDONYM_KEY", "").encode() or _one_time_key()
    return privacy.anonymised_log(parsed(spark, data_dir), key)


def active_hosts(spark: SparkSession, data_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Different hosts of the 7 and 30 days up to each day. The days' summaries
    are kept in ``summaries_dir``, from which ``active.hosts_between`` answers
    any other period."""
    path = summaries_dir or scratch_path(spark, "host-summaries")
    active.store_host_summaries(parsed(spark, data_dir), path)
    return active.active_hosts(active.host_summaries(spark, path))
