"""Every job with a DuckDB statement gives the same rows as the statement."""

import pytest

from loglark.plans import cleaning, named, parsed_jobs, duckdb_sql as R, table_jobs
from tests.helpers import as_multiset, duckdb_rows

PARSED = [
    (parsed_jobs.parse_access_logs, R.PARSE_ACCESS_LOGS_SQL),
    (parsed_jobs.top_paths, R.TOP_PATHS_SQL),
    (parsed_jobs.requests_per_day, R.REQUESTS_PER_DAY_SQL),
    (parsed_jobs.unique_hosts_per_month, R.UNIQUE_HOSTS_PER_MONTH_SQL),
    (parsed_jobs.count_404s, R.COUNT_404S_SQL),
    (parsed_jobs.top_hosts, R.TOP_HOSTS_SQL),
    (parsed_jobs.avg_size_by_status, R.AVG_SIZE_BY_STATUS_SQL),
    (parsed_jobs.requests_with_status, R.REQUESTS_WITH_STATUS_SQL),
    (parsed_jobs.host_history, R.HOST_HISTORY_SQL),
    (parsed_jobs.top_resources, R.TOP_RESOURCES_SQL),
    (parsed_jobs.bytes_by_host, R.BYTES_BY_HOST_SQL),
    (parsed_jobs.method_protocol_mix, R.METHOD_PROTOCOL_MIX_SQL),
    (parsed_jobs.size_histogram, R.SIZE_HISTOGRAM_SQL),
    (parsed_jobs.requests_per_hour, R.REQUESTS_PER_HOUR_SQL),
    (parsed_jobs.status_class_per_day, R.STATUS_CLASS_PER_DAY_SQL),
    (parsed_jobs.bytes_per_day, R.BYTES_PER_DAY_SQL),
    (parsed_jobs.top_404_paths, R.TOP_404_PATHS_SQL),
    (parsed_jobs.error_rate_per_host, R.ERROR_RATE_PER_HOST_SQL),
    (parsed_jobs.top_paths_per_day, R.TOP_PATHS_PER_DAY_SQL),
    (parsed_jobs.unique_hosts_per_day, R.UNIQUE_HOSTS_PER_DAY_SQL),
    (parsed_jobs.new_hosts_per_day, R.NEW_HOSTS_PER_DAY_SQL),
    (parsed_jobs.host_activity, R.HOST_ACTIVITY_SQL),
    (parsed_jobs.hour_of_day_profile, R.HOUR_OF_DAY_PROFILE_SQL),
    (parsed_jobs.peak_minute_per_day, R.PEAK_MINUTE_PER_DAY_SQL),
    (parsed_jobs.rolling_7day_requests, R.ROLLING_7DAY_REQUESTS_SQL),
    (parsed_jobs.traffic_rollup, R.TRAFFIC_ROLLUP_SQL),
    (parsed_jobs.anomalous_days, R.ANOMALOUS_DAYS_SQL),
    (parsed_jobs.label_coverage, R.LABEL_COVERAGE_SQL),
    (parsed_jobs.host_sessions, R.HOST_SESSIONS_SQL),
    (parsed_jobs.sessions_per_day, R.SESSIONS_PER_DAY_SQL),
    (parsed_jobs.peak_concurrent_visits, R.PEAK_CONCURRENT_VISITS_SQL),
    (parsed_jobs.path_transitions, R.PATH_TRANSITIONS_SQL),
    (parsed_jobs.out_of_order_lines, R.OUT_OF_ORDER_LINES_SQL),
    (parsed_jobs.top_agents, R.TOP_AGENTS_SQL),
    (parsed_jobs.referrer_domains, R.REFERRER_DOMAINS_SQL),
    (parsed_jobs.broken_links, R.BROKEN_LINKS_SQL),
    (parsed_jobs.host_retention, R.HOST_RETENTION_SQL),
    (parsed_jobs.entry_exit_pages, R.ENTRY_EXIT_PAGES_SQL),
    (table_jobs.decode_log_lines, R.DECODE_LOG_LINES_SQL),
    (table_jobs.effective_landings, R.EFFECTIVE_LANDINGS_SQL),
    (table_jobs.raw_logs_view, R.RAW_LOGS_VIEW_SQL),
    (table_jobs.processed_rows, R.PROCESSED_ROWS_SQL),
    (table_jobs.quarantine_unparsed_lines, R.QUARANTINE_UNPARSED_LINES_SQL),
    (table_jobs.parse_quality_per_landing, R.PARSE_QUALITY_PER_LANDING_SQL),
    (table_jobs.duplicate_lines, R.DUPLICATE_LINES_SQL),
    (table_jobs.clean_access_logs, R.CLEAN_ACCESS_LOGS_SQL),
    (table_jobs.export_top_hosts_csv, R.TOP_HOSTS_SQL),
    (cleaning.clean_new_landings, R.CLEAN_NEW_LANDINGS_SQL),
]


def _check(spark, data_dir, job, sql):
    got = as_multiset(job(spark, data_dir).collect())
    expected = as_multiset(duckdb_rows(data_dir, sql))
    assert got == expected


@pytest.mark.parametrize("job,sql", PARSED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_rows(spark, odd_dir, job, sql):
    _check(spark, odd_dir, job, sql)


def test_odd_rows_warehouse(spark, odd_dir):
    _check(spark, odd_dir, table_jobs.load_processed_logs, R.LOAD_PROCESSED_LOGS_SQL)


def test_named_analyses_match_the_warehouse_jobs(spark, small_dir):
    pairs = {
        "top_hosts": table_jobs.top_hosts_processed,
        "requests_per_day": table_jobs.requests_per_log_date,
        "unique_users_per_month": table_jobs.unique_hosts_per_month_name,
        "count_404s": table_jobs.count_404s_processed,
        "avg_size_by_status": table_jobs.avg_size_by_status_processed,
        "top_urls": table_jobs.top_paths_processed,
    }
    for name, job in pairs.items():
        got = named.run_named_analysis(spark, small_dir, name).collect()
        assert as_multiset(got) == as_multiset(job(spark, small_dir).collect()), name
    # Any SQL text over the registered views runs as well.
    assert named.run_analysis(spark, "SELECT count(*) AS n FROM parsed_logs").first()["n"] > 0
