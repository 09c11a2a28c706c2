"""DuckDB statements that state what the jobs compute, used to test them.

Each statement runs over the landing tables registered as views under their
own names (``log_lines``, ``log_batches``, ``processed_logs``,
``host_labels``). They share common table expressions that decode lines and
parse records with DuckDB's own functions (RE2 regular expressions,
``try_strptime``), independently of the Spark code: decoding keeps the
well-formed UTF-8 sequences of the line's hexadecimal form, which is the same
as dropping every byte outside one.
"""

from __future__ import annotations

_NS = r"[^ \t\r\n\x0b\x0c]"
_RECORD = rf'(?s)^({_NS}+) ({_NS}+) ({_NS}+) \[(.*?)\] "(.*?)" ([0-9]{{3}}) ({_NS}+)'
_TIME = (
    r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"(?: ([+-])([01][0-9]|2[0-3])([0-5][0-9]))?$"
)
# Well-formed UTF-8 sequences written as upper-case hexadecimal.
_UTF8_HEX = (
    "(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])"
)
_FIELDS = "['host', 'identity', 'user', 'time', 'request', 'status', 'size']"


def _decoded(source: str) -> str:
    return f"""
    SELECT line_id, batch_id, line_no,
      regexp_replace(coalesce(decode(unhex(array_to_string(
        regexp_extract_all(hex(line), '({_UTF8_HEX})|[0-9A-F]{{2}}', 1), ''))), ''), '\\r\\z', '') AS text
    FROM {source}"""


_CURRENT = """
    SELECT batch_id FROM log_batches
    QUALIFY row_number() OVER (PARTITION BY batch_name ORDER BY landed_at DESC, batch_id DESC) = 1"""

# Decoded lines of every landing, and of the current landing of each name.
ALL_TEXTS_CTE = f"all_texts AS ({_decoded('log_lines')})"
TEXTS_CTE = (
    f"current_batches AS ({_CURRENT}),\n"
    f"texts AS ({_decoded('log_lines JOIN current_batches USING (batch_id)')})"
)

_SIZE = "CASE WHEN {s} = '-' THEN 0::BIGINT WHEN regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"

# The parsed log of the current landings, with the logged offset in seconds.
_PARSED_BODY = f""",
matched AS (
  SELECT line_id, batch_id, line_no, regexp_extract(text, '{_RECORD}', {_FIELDS}) AS f
  FROM texts WHERE regexp_matches(text, '{_RECORD}')),
fields AS (
  SELECT line_id, batch_id, line_no, f.host AS host, f.identity AS identity, f."user" AS "user",
    f.time AS time, f.request AS request, CAST(f.status AS INTEGER) AS status,
    {_SIZE.format(s='f.size')} AS size,
    CASE WHEN regexp_matches(f.time, '{_TIME}')
      THEN regexp_extract(f.time, '{_TIME}', ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'sg', 'oh', 'om']) END AS tp,
    regexp_extract_all(f.request, '{_NS}+') AS toks
  FROM matched),
timed AS (
  SELECT *,
    CASE WHEN tp IS NOT NULL AND CAST(tp.y AS INTEGER) >= 1 AND CAST(tp.ss AS INTEGER) < 60 THEN
      try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(tp.y AS INTEGER),
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(tp.mon)),
        CAST(tp.d AS INTEGER), CAST(tp.hh AS INTEGER), CAST(tp.mi AS INTEGER), CAST(tp.ss AS INTEGER)),
        '%Y-%m-%d %H:%M:%S') END AS datetime
  FROM fields),
parsed AS (
  SELECT line_id, batch_id, line_no, host, identity, "user", time, datetime,
    strftime(datetime, '%Y-%m-%d') AS date, strftime(datetime, '%Y-%m') AS month,
    request, toks[1] AS method, coalesce(toks[2], request) AS path, toks[3] AS protocol, status, size,
    CASE WHEN datetime IS NOT NULL AND tp.sg = '-' THEN -(TRY_CAST(tp.oh AS INTEGER) * 3600 + TRY_CAST(tp.om AS INTEGER) * 60)
         WHEN datetime IS NOT NULL AND tp.sg = '+' THEN TRY_CAST(tp.oh AS INTEGER) * 3600 + TRY_CAST(tp.om AS INTEGER) * 60
    END AS offset_seconds
  FROM timed)"""
PARSED_CTE = TEXTS_CTE + _PARSED_BODY
# The parsed log of every landing, replaced ones included (as a stream sees it).
ALL_PARSED_CTE = f"texts AS ({_decoded('log_lines')})" + _PARSED_BODY

# Raw table rows (whole-line match, else all NULL) and warehouse rows.
RAW_CTE = TEXTS_CTE + f""",
raw AS (
  SELECT line_id, f.host AS host, f.identity AS identity, f."user" AS "user", f.time AS time,
    f.request AS request, CAST(f.status AS INTEGER) AS status, f.size AS size
  FROM (SELECT line_id, CASE WHEN regexp_matches(text, '{_RECORD}$')
          THEN regexp_extract(text, '{_RECORD}$', {_FIELDS}) END AS f FROM texts)),
wrows AS (
  SELECT line_id, host, identity, "user", request, status, {_SIZE.format(s='size')} AS size,
    CASE WHEN length(time) > 0 THEN substr(time, 1, 11) END AS log_date
  FROM raw),
loaded AS (
  SELECT host, identity, "user", request, status, size, log_date FROM wrows
  UNION ALL
  SELECT host, identity, "user", request, status, size, nullif(log_date, '') FROM processed_logs p
  WHERE NOT EXISTS (SELECT 1 FROM wrows w WHERE w.log_date IS NOT DISTINCT FROM nullif(p.log_date, '')))"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


def _top(key: str, measure: str, source: str, n: int = 10, where: str = "") -> str:
    return (f"SELECT {key}, count(*) AS {measure} FROM {source} {where} GROUP BY {key} "
            f"ORDER BY {measure} DESC, {key} ASC NULLS LAST LIMIT {n}")


PARSE_ACCESS_LOGS_SQL = _with(PARSED_CTE, "SELECT line_id, host, identity, \"user\", time, datetime, date, month, "
                              "request, method, path, protocol, status, size FROM parsed")
TOP_PATHS_SQL = _with(PARSED_CTE, _top("path", "count", "parsed"))
REQUESTS_PER_DAY_SQL = _with(PARSED_CTE, "SELECT date, count(*) AS count FROM parsed WHERE date IS NOT NULL "
                             "GROUP BY date ORDER BY date")
UNIQUE_HOSTS_PER_MONTH_SQL = _with(PARSED_CTE, "SELECT month, count(DISTINCT host) AS unique_hosts FROM parsed "
                                   "WHERE month IS NOT NULL GROUP BY month ORDER BY month")
COUNT_404S_SQL = _with(PARSED_CTE, "SELECT count(*) FILTER (WHERE status = 404) AS total_404s FROM parsed")
TOP_HOSTS_SQL = _with(PARSED_CTE, _top("host", "total_requests", "parsed"))
AVG_SIZE_BY_STATUS_SQL = _with(PARSED_CTE, "SELECT status, avg(size) AS avg_response_size FROM parsed "
                               "GROUP BY status ORDER BY status")
REQUESTS_WITH_STATUS_SQL = _with(PARSED_CTE, "SELECT line_id, host, datetime, request, path, size FROM parsed "
                                 "WHERE status = 404")
HOST_HISTORY_SQL = _with(PARSED_CTE, "SELECT line_id, datetime, request, status, size FROM parsed "
                         "WHERE host = 'gw-relay-01.proxy.northwind.example' ORDER BY datetime NULLS LAST, line_id")
TOP_RESOURCES_SQL = _with(PARSED_CTE, _top("resource", "count",
                                           "(SELECT split_part(split_part(path, '?', 1), '#', 1) AS resource "
                                           "FROM parsed)"))
BYTES_BY_HOST_SQL = _with(PARSED_CTE, "SELECT host, count(*) AS requests, "
                          "CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes FROM parsed GROUP BY host "
                          "ORDER BY total_bytes DESC, host ASC NULLS LAST LIMIT 10")
METHOD_PROTOCOL_MIX_SQL = _with(PARSED_CTE, "SELECT method, protocol, count(*) AS requests FROM parsed "
                                "GROUP BY method, protocol")
SIZE_HISTOGRAM_SQL = _with(PARSED_CTE, """SELECT bucket, count(*) AS requests,
  CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes FROM (
  SELECT size, CASE WHEN size >= 1 THEN CAST(length(bin(size)) AS INTEGER) - 1
                    WHEN size <= 0 THEN -1 END AS bucket FROM parsed) GROUP BY bucket""")
REQUESTS_PER_HOUR_SQL = _with(PARSED_CTE, "SELECT date, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS requests "
                              "FROM parsed WHERE datetime IS NOT NULL GROUP BY ALL")
STATUS_CLASS_PER_DAY_SQL = _with(PARSED_CTE, "SELECT date, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, "
                                 "count(*) AS requests FROM parsed WHERE datetime IS NOT NULL GROUP BY ALL")
BYTES_PER_DAY_SQL = _with(PARSED_CTE, "SELECT date, count(*) AS requests, "
                          "CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes, "
                          "count(*) FILTER (WHERE size IS NULL) AS null_size_rows "
                          "FROM parsed WHERE datetime IS NOT NULL GROUP BY date")
TOP_404_PATHS_SQL = _with(PARSED_CTE, _top("path", "total_404s", "parsed", where="WHERE status = 404"))
ERROR_RATE_PER_HOST_SQL = _with(PARSED_CTE, "SELECT host, count(*) AS requests, "
                                "count(*) FILTER (WHERE status >= 400) AS errors, "
                                "(count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate "
                                "FROM parsed GROUP BY host HAVING count(*) >= 100")
TOP_PATHS_PER_DAY_SQL = _with(PARSED_CTE, """SELECT date, CAST(rank AS INTEGER) AS rank, path, count FROM (
  SELECT date, path, count, row_number() OVER (PARTITION BY date ORDER BY count DESC, path ASC) AS rank
  FROM (SELECT date, path, count(*) AS count FROM parsed WHERE datetime IS NOT NULL GROUP BY date, path))
WHERE rank <= 3""")
UNIQUE_HOSTS_PER_DAY_SQL = _with(PARSED_CTE, "SELECT date, count(DISTINCT host) AS unique_hosts FROM parsed "
                                 "WHERE datetime IS NOT NULL GROUP BY date")
NEW_HOSTS_PER_DAY_SQL = _with(PARSED_CTE, "SELECT date, count(*) AS new_hosts FROM (SELECT host, min(date) AS date "
                              "FROM parsed WHERE datetime IS NOT NULL GROUP BY host) GROUP BY date")
HOST_ACTIVITY_SQL = _with(PARSED_CTE, "SELECT host, count(*) AS requests, min(datetime) AS first_seen, "
                          "max(datetime) AS last_seen, count(DISTINCT date) AS active_days FROM parsed GROUP BY host")
HOUR_OF_DAY_PROFILE_SQL = _with(PARSED_CTE, "SELECT hour, requests, requests / sum(requests) OVER () AS share FROM ("
                                "SELECT CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS requests FROM parsed "
                                "WHERE datetime IS NOT NULL GROUP BY 1)")
PEAK_MINUTE_PER_DAY_SQL = _with(PARSED_CTE, """SELECT date, minute, requests FROM (
  SELECT date, minute, requests, row_number() OVER (PARTITION BY date ORDER BY requests DESC, minute ASC) AS r
  FROM (SELECT date, strftime(datetime, '%H:%M') AS minute, count(*) AS requests FROM parsed
        WHERE datetime IS NOT NULL GROUP BY ALL)) WHERE r = 1""")
ROLLING_7DAY_REQUESTS_SQL = _with(PARSED_CTE, """SELECT d.date, d.requests, CAST(sum(e.requests) AS BIGINT) AS requests_7d
FROM (SELECT date, count(*) AS requests FROM parsed WHERE date IS NOT NULL GROUP BY date) d
JOIN (SELECT date, count(*) AS requests FROM parsed WHERE date IS NOT NULL GROUP BY date) e
  ON CAST(e.date AS DATE) BETWEEN CAST(d.date AS DATE) - 6 AND CAST(d.date AS DATE)
GROUP BY d.date, d.requests""")
TRAFFIC_ROLLUP_SQL = _with(PARSED_CTE, "SELECT substr(date, 1, 4) AS year, substr(date, 1, 7) AS month, date, "
                           "count(*) AS requests FROM parsed WHERE date IS NOT NULL GROUP BY ROLLUP (1, 2, 3)")
ANOMALOUS_DAYS_SQL = _with(PARSED_CTE, """,
daily AS (SELECT CAST(date AS DATE) AS day, count(*) AS requests
  FROM parsed WHERE date IS NOT NULL GROUP BY 1),
series AS (SELECT CAST(g.day AS DATE) AS day, coalesce(d.requests, 0) AS requests
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM daily) g
  LEFT JOIN daily d ON d.day = CAST(g.day AS DATE)),
stats AS (SELECT day, requests,
  count(*) OVER w AS n, sum(requests) OVER w AS s, sum(requests * requests) OVER w AS ss
  FROM series WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT CAST(day AS VARCHAR) AS date, requests, s / 7 AS baseline_mean, sqrt((7 * ss - s * s) / 49) AS baseline_sd
FROM stats
WHERE n = 7 AND 7 * ss - s * s > 0 AND (7 * requests - s) * (7 * requests - s) > 9 * (7 * ss - s * s)""")
LABEL_COVERAGE_SQL = _with(PARSED_CTE, """,
lab AS (SELECT host, labelled_on, min(label) AS lo, max(label) AS hi,
  count(*) AS n FROM host_labels GROUP BY host, labelled_on),
per_host AS (SELECT host, arg_max(CASE WHEN lo = hi THEN lo END, labelled_on) AS verdict, sum(n) AS verdicts
  FROM lab GROUP BY host)
SELECT h.host, h.verdict, CAST(h.verdicts AS BIGINT) AS verdicts, coalesce(r.requests, 0) AS requests
FROM per_host h LEFT JOIN (SELECT host, count(*) AS requests FROM parsed GROUP BY host) r ON r.host = h.host""")
DECODE_LOG_LINES_SQL = _with(ALL_TEXTS_CTE, "SELECT line_id, batch_id, line_no, text FROM all_texts")
EFFECTIVE_LANDINGS_SQL = """WITH n AS (SELECT batch_id, count(*) AS n FROM log_lines GROUP BY batch_id),
b AS (SELECT b.*, coalesce(n.n, 0) AS n,
  row_number() OVER (PARTITION BY batch_name ORDER BY landed_at DESC, batch_id DESC) AS r
  FROM log_batches b LEFT JOIN n USING (batch_id))
SELECT batch_name, max(batch_id) FILTER (WHERE r = 1) AS batch_id, max(landed_at) FILTER (WHERE r = 1) AS landed_at,
  count(*) AS landings, CAST(max(n) FILTER (WHERE r = 1) AS BIGINT) AS lines,
  CAST(coalesce(sum(n) FILTER (WHERE r > 1), 0) AS BIGINT) AS replaced_lines
FROM b GROUP BY batch_name"""
RAW_LOGS_VIEW_SQL = _with(RAW_CTE, "SELECT * FROM raw")
PROCESSED_ROWS_SQL = _with(RAW_CTE, "SELECT * FROM wrows")
QUARANTINE_UNPARSED_LINES_SQL = _with(TEXTS_CTE, f"""SELECT line_id, batch_id, line_no, text,
  CASE WHEN regexp_full_match(text, '[ \\t\\r\\n\\x0b\\x0c]*') THEN 'blank' ELSE 'unparsed' END AS reason
FROM texts WHERE NOT regexp_matches(text, '{_RECORD}')""")
PARSE_QUALITY_PER_LANDING_SQL = _with(ALL_TEXTS_CTE, f""",
flags AS (SELECT batch_id, regexp_matches(text, '{_RECORD}') AS parsed,
  regexp_matches(text, '{_RECORD}$') AS full_match,
  regexp_full_match(text, '[ \\t\\r\\n\\x0b\\x0c]*') AS blank,
  CASE WHEN regexp_matches(text, '{_RECORD}') THEN regexp_extract(text, '{_RECORD}', {_FIELDS}) END AS f
  FROM all_texts),
tf AS (SELECT *, CASE WHEN f IS NOT NULL AND regexp_matches(f.time, '{_TIME}')
  THEN regexp_extract(f.time, '{_TIME}', ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'sg', 'oh', 'om']) END AS tp FROM flags),
q AS (SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE parsed) AS parsed,
  count(*) FILTER (WHERE full_match) AS full_match, count(*) FILTER (WHERE blank) AS blank,
  count(*) FILTER (WHERE parsed AND (tp IS NULL OR CAST(tp.y AS INTEGER) < 1 OR CAST(tp.ss AS INTEGER) >= 60 OR
    try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(tp.y AS INTEGER),
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(tp.mon)),
      CAST(tp.d AS INTEGER), CAST(tp.hh AS INTEGER), CAST(tp.mi AS INTEGER), CAST(tp.ss AS INTEGER)),
      '%Y-%m-%d %H:%M:%S') IS NULL)) AS undated,
  count(*) FILTER (WHERE parsed AND ({_SIZE.format(s='f.size')}) IS NULL) AS bad_size
  FROM tf GROUP BY batch_id)
SELECT b.batch_id, b.batch_name, coalesce(lines, 0) AS lines, coalesce(parsed, 0) AS parsed,
  coalesce(full_match, 0) AS full_match, coalesce(blank, 0) AS blank, coalesce(undated, 0) AS undated,
  coalesce(bad_size, 0) AS bad_size
FROM log_batches b LEFT JOIN q USING (batch_id)""")
DUPLICATE_LINES_SQL = _with(TEXTS_CTE, "SELECT text, count(*) AS occurrences, min(line_id) AS first_line_id "
                            "FROM texts GROUP BY text HAVING count(*) >= 2")
CLEAN_ACCESS_LOGS_SQL = _with(TEXTS_CTE, f"""SELECT DISTINCT concat_ws(chr(9), f.host, f.identity, f."user", f.time,
  f.request, f.status, CASE WHEN f.size = '-' THEN '0' ELSE f.size END) AS line
FROM (SELECT regexp_extract(text, '{_RECORD}', {_FIELDS}) AS f FROM texts WHERE regexp_matches(text, '{_RECORD}'))""")
_SESSION_ROWS = """,
ev AS (SELECT host, line_id, path,
  datetime - to_seconds(coalesce(offset_seconds, 0)) AS instant FROM parsed WHERE datetime IS NOT NULL),
ordered AS (SELECT *, lag(instant) OVER (PARTITION BY host ORDER BY instant, line_id) AS prev_instant,
  lag(path) OVER (PARTITION BY host ORDER BY instant, line_id) AS prev_path FROM ev),
flagged AS (SELECT *, prev_instant IS NULL OR epoch(instant) - epoch(prev_instant) > 1800 AS is_start FROM ordered),
numbered AS (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY host ORDER BY instant, line_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM flagged)"""
HOST_SESSIONS_SQL = _with(PARSED_CTE + _SESSION_ROWS, """SELECT host, CAST(session_no AS INTEGER) AS session_no,
  min(instant) AS session_start, max(instant) AS session_end, count(*) AS requests,
  count(DISTINCT path) AS distinct_paths FROM numbered GROUP BY host, session_no""")
SESSIONS_PER_DAY_SQL = _with(PARSED_CTE + _SESSION_ROWS, """SELECT strftime(s0, '%Y-%m-%d') AS date,
  count(*) AS sessions, avg(n) AS avg_requests, avg(epoch(s1) - epoch(s0)) AS avg_duration_seconds
FROM (SELECT host, session_no, min(instant) AS s0, max(instant) AS s1, count(*) AS n FROM numbered
      GROUP BY host, session_no) GROUP BY 1""")
PATH_TRANSITIONS_SQL = _with(PARSED_CTE + _SESSION_ROWS, """SELECT prev_path AS from_path, path AS to_path,
  count(*) AS transitions FROM numbered WHERE NOT is_start GROUP BY ALL""")
OUT_OF_ORDER_LINES_SQL = _with(PARSED_CTE, """,
ev AS (SELECT line_id, batch_id, line_no,
  datetime - to_seconds(coalesce(offset_seconds, 0)) AS instant FROM parsed WHERE datetime IS NOT NULL),
w AS (SELECT *, max(instant) OVER (PARTITION BY batch_id ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM ev)
SELECT line_id, batch_id, line_no, instant, CAST(epoch(prior) - epoch(instant) AS BIGINT) AS lag_seconds
FROM w WHERE epoch(prior) - epoch(instant) > 3600""")

# Warehouse table after the load, and the analyses over it.
LOAD_PROCESSED_LOGS_SQL = _with(RAW_CTE, "SELECT * FROM loaded")
TOTAL_ROWS_SQL = _with(RAW_CTE, "SELECT count(*) AS total_rows FROM loaded")
TOP_REQUESTS_SQL = _with(RAW_CTE, _top("request", "total_requests", "loaded"))
TOP_PATHS_PROCESSED_SQL = _with(RAW_CTE, _top("path", "count", f"(SELECT coalesce(regexp_extract_all(request, "
                                                               f"'{_NS}+')[2], request) AS path FROM loaded)"))
REQUESTS_PER_LOG_DATE_SQL = _with(RAW_CTE, "SELECT log_date, count(*) AS daily_requests FROM loaded "
                                  "GROUP BY log_date ORDER BY log_date NULLS FIRST")
UNIQUE_HOSTS_PER_MONTH_NAME_SQL = _with(RAW_CTE, "SELECT substr(log_date, 4, 3) AS month, "
                                        "count(DISTINCT host) AS unique_users FROM loaded GROUP BY 1 "
                                        "ORDER BY 1 NULLS FIRST")
COUNT_404S_PROCESSED_SQL = _with(RAW_CTE, "SELECT count(*) FILTER (WHERE status = 404) AS total_404s FROM loaded")
TOP_HOSTS_PROCESSED_SQL = _with(RAW_CTE, _top("host", "total_requests", "loaded"))
AVG_SIZE_BY_STATUS_PROCESSED_SQL = _with(RAW_CTE, "SELECT status, avg(size) AS avg_response_size FROM loaded "
                                         "GROUP BY status ORDER BY status NULLS FIRST")

# Warehouse rows per landing and day, over every landing (replaced ones too).
LANDING_DAY_COUNTS_SQL = _with(ALL_TEXTS_CTE, f""",
days AS (SELECT batch_id, CASE WHEN regexp_matches(text, '{_RECORD}$')
  THEN regexp_extract(text, '{_RECORD}$', {_FIELDS}).time END AS time FROM all_texts)
SELECT batch_id, CASE WHEN length(time) > 0 THEN substr(time, 1, 11) END AS log_date, count(*) AS n
FROM days GROUP BY ALL""")

STREAM_PARSE_TO_TABLE_SQL = _with(ALL_PARSED_CTE, "SELECT line_id, batch_id, host, datetime, date, request, path, "
                                  "status, size FROM parsed")
STREAM_REQUESTS_PER_DAY_SQL = _with(ALL_PARSED_CTE, "SELECT date, count(*) AS count FROM parsed "
                                    "WHERE date IS NOT NULL GROUP BY date")
STREAM_STATUS_PER_HOUR_SQL = _with(ALL_PARSED_CTE, "SELECT date_trunc('hour', datetime - to_seconds("
                                   "coalesce(offset_seconds, 0))) AS window_start, status, count(*) AS requests "
                                   "FROM parsed WHERE datetime IS NOT NULL GROUP BY ALL")

# Records with the text that follows them, and reports on referrers and agents.
_TAILS = f""",
tails AS (SELECT status, path, regexp_replace(text, '{_RECORD}', '') AS tail FROM parsed JOIN texts USING (line_id)),
referred AS (SELECT status, path, regexp_extract(tail, '(?s)^ "(.*?)"( |$)', 1) AS referrer FROM tails
  WHERE regexp_matches(tail, '(?s)^ "(.*?)"( |$)'))"""
TOP_AGENTS_SQL = _with(PARSED_CTE + _TAILS, _top("agent", "requests", """(SELECT regexp_extract(tail,
  '(?s)^ "(.*?)" "(.*)"$', 2) AS agent FROM tails WHERE regexp_matches(tail, '(?s)^ "(.*?)" "(.*)"$'))"""))
REFERRER_DOMAINS_SQL = _with(PARSED_CTE + _TAILS, """SELECT lower(regexp_replace(regexp_replace(
  regexp_extract(referrer, '^(?i:https?)://([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', '')) AS domain, count(*) AS requests
FROM referred GROUP BY 1 HAVING domain <> ''""")
BROKEN_LINKS_SQL = _with(PARSED_CTE + _TAILS, """SELECT referrer, path, count(*) AS requests FROM referred
WHERE status = 404 AND referrer NOT IN ('', '-') GROUP BY ALL""")
HOST_RETENTION_SQL = _with(PARSED_CTE, """,
firsts AS (SELECT host, min(month) AS cohort FROM parsed WHERE month IS NOT NULL GROUP BY host),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_later,
  count(DISTINCT host) AS active_hosts, count(DISTINCT host) / any_value(n) AS share
FROM parsed JOIN firsts USING (host) JOIN sizes USING (cohort) WHERE month IS NOT NULL GROUP BY 1, 2""")
ENTRY_EXIT_PAGES_SQL = _with(PARSED_CTE + _SESSION_ROWS, """,
visits AS (SELECT arg_min(path, (instant, line_id)) AS a, arg_max(path, (instant, line_id)) AS b, count(*) AS n
  FROM numbered GROUP BY host, session_no)
SELECT path, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits, CAST(sum(o) AS BIGINT) AS bounces,
  CASE WHEN sum(e) > 0 THEN sum(o) / sum(e) END AS bounce_rate
FROM (SELECT a AS path, 1 AS e, 0 AS x, CAST(n = 1 AS INTEGER) AS o FROM visits UNION ALL SELECT b, 0, 1, 0 FROM visits)
GROUP BY path""")
RECONCILE_WAREHOUSE_SQL = _with(RAW_CTE + _PARSED_BODY, """,
logged AS (SELECT host, identity, "user", request, status, size, CASE WHEN time <> '' THEN substr(time, 1, 11) END AS log_date
  FROM parsed),
missing AS (SELECT log_date, count(*) AS n FROM (FROM logged EXCEPT ALL FROM loaded) GROUP BY 1),
extra AS (SELECT log_date, count(*) AS n FROM (FROM loaded EXCEPT ALL FROM logged) GROUP BY 1),
w AS (SELECT log_date, count(*) AS n FROM loaded GROUP BY 1), l AS (SELECT log_date, count(*) AS n FROM logged GROUP BY 1)
SELECT log_date, CAST(sum(w) AS BIGINT), CAST(sum(l) AS BIGINT), CAST(sum(m) AS BIGINT), CAST(sum(e) AS BIGINT) FROM (
  SELECT log_date, n AS w, 0 AS l, 0 AS m, 0 AS e FROM w UNION ALL SELECT log_date, 0, n, 0, 0 FROM l
  UNION ALL SELECT log_date, 0, 0, n, 0 FROM missing UNION ALL SELECT log_date, 0, 0, 0, n FROM extra)
GROUP BY log_date""")

# Each analysis of the warehouse table with its columns for item and value, and its order.
_EXPORTED = {
    "top_paths_processed": (TOP_PATHS_PROCESSED_SQL, "path", "count", "count DESC, path NULLS LAST"),
    "requests_per_log_date": (REQUESTS_PER_LOG_DATE_SQL, "log_date", "daily_requests", "log_date NULLS FIRST"),
    "unique_hosts_per_month_name": (UNIQUE_HOSTS_PER_MONTH_NAME_SQL, "month", "unique_users", "month NULLS FIRST"),
    "count_404s_processed": (COUNT_404S_PROCESSED_SQL, "NULL", "total_404s", "total_404s"),
    "top_hosts_processed": (TOP_HOSTS_PROCESSED_SQL, "host", "total_requests", "total_requests DESC, host NULLS LAST"),
    "avg_size_by_status_processed": (AVG_SIZE_BY_STATUS_PROCESSED_SQL, "status", "avg_response_size", "status NULLS FIRST"),
    "top_requests": (TOP_REQUESTS_SQL, "request", "total_requests", "total_requests DESC, request NULLS LAST"),
}
EXPORT_WAREHOUSE_ANALYSES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
    f"CAST({item} AS VARCHAR) AS item, CAST({value} AS DOUBLE) AS value FROM ({sql})"
    for name, (sql, item, value, order) in _EXPORTED.items())

# Every landing counts, and a record belongs to the first that gave it.
CLEAN_NEW_LANDINGS_SQL = _with(ALL_TEXTS_CTE, f"""SELECT line, min(row(landed_at, batch_id))[2] AS batch_id FROM (
  SELECT batch_id, concat_ws(chr(9), f.host, f.identity, f."user", f.time, f.request, f.status,
    CASE WHEN f.size = '-' THEN '0' ELSE f.size END) AS line
  FROM (SELECT batch_id, regexp_extract(text, '{_RECORD}', {_FIELDS}) AS f FROM all_texts WHERE regexp_matches(text, '{_RECORD}')))
JOIN log_batches USING (batch_id) GROUP BY line""")

# The peak is reached when some session begins, or at midnight.
PEAK_CONCURRENT_VISITS_SQL = f"""WITH visits AS ({HOST_SESSIONS_SQL}),
days AS (SELECT *, unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day FROM visits),
pieces AS (SELECT day, greatest(session_start, day) AS a, least(session_end, day + INTERVAL 86399 SECOND) AS b FROM days),
running AS (SELECT p.day, p.a, count(*) AS n FROM (SELECT DISTINCT day, a FROM pieces) p
  JOIN pieces q ON q.day = p.day AND q.a <= p.a AND q.b >= p.a GROUP BY 1, 2)
SELECT strftime(day, '%Y-%m-%d') AS date, n AS peak_sessions, a AS peak_at FROM running
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, a) = 1"""
