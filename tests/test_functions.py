"""Column rules on small rows built here, checked against plain Python."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from loglark.functions import lenient_utf8, log_fields, parse_log_time, offset_seconds, size_value
from loglark.operators.analyses import size_bucket
from loglark.operators.parse import parse_records, raw_records, unparsed_lines, warehouse_rows

# Lines made up for the test, covering the edge cases of the log format.
FIXTURE_LINES = [
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'b.example id bob [01/Jul/1995:09:00:00 -0400] "POST /x HTTP/1.1" 200 300',
    'b.example - - [02/Jul/1995:10:00:00 -0400] "GET /gone HTTP/1.0" 404 -',
    'b.example - - [02/Jul/1995:10:00:00 -0400] "GET /gone HTTP/1.0" 404 0',
    'c.example - - [31/Jul/1995:23:30:00 -0400] "GET /y" 200 50',
    'c.example - - [01/Aug/1995:08:00:00] "/only" 400 10',
    'd.example - - [01/Jul/1996:08:00:00 +0530] "" 400 -',
    'a.example - - [31/Feb/1995:00:00:00 -0400] "GET /x HTTP/1.0" 200 200',
    'e.example - - [01/Aug/1995:09:00:00 -0400] "GET /a b HTTP/1.0" 200 20',
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100 "-" "agent/1.0"',
    'f.example - - [02/Jul/1995:11:00:00 -0400] "GET /q="z" HTTP/1.0" 500 n/a',
    'g.example - - [02/Jul/1995:12:00:00 -0400] "GET /big HTTP/1.0" 200 3000000000',
    '',
    'not a log line',
    'h.example - - [01/may/2024:23:59:60 +0000] "get /p q HTTP/1.1" 200 12.5',
    ' h.example - - [01/May/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1',
    'h.example - - [1/MAY/2024:1:2:3 +0100] "GET\t/tab HTTP/1.1" 099 1e3',
]


def texts_df(spark, lines):
    rows = [(i + 1, 1, i, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, batch_id BIGINT, line_no INT, text STRING")


def test_lenient_utf8_drops_only_invalid_bytes(spark):
    # Byte strings made up for the test: invalid, truncated, overlong and
    # surrogate sequences, a real U+FFFD, a byte-order mark and CR endings.
    cases = [
        b"a\xffb", b"g\xe2\x82", b"c\xef\xbf\xbdd\xe9", b"\xed\xa0\x80x", b"\xc0\x80y",
        b"\xf4\x90\x80\x80z", b"\xef\xbb\xbfhi\r", b"ok\r\r", b"\xe2\x82\xe2\x82\xac", b"\xf0\x9f\x98",
        b"", b"\r", b"x\r\xff",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "b BINARY")
    got = [r.t for r in df.select(lenient_utf8(F.col("b")).alias("t")).collect()]
    for raw, text in zip(cases, got):
        expected = raw.decode("utf-8", "ignore")
        if expected.endswith("\r"):
            expected = expected[:-1]
        assert text == expected, raw


NS = r"[^ \t\r\n\x0b\x0c]"
PATTERN = re.compile(rf'^({NS}+) ({NS}+) ({NS}+) \[(.*?)\] "(.*?)" ([0-9]{{3}}) ({NS}+)', re.S)


def test_prefix_and_full_match_follow_the_pattern(spark):
    df = texts_df(spark, FIXTURE_LINES)
    prefix = df.select("text", log_fields(F.col("text")).alias("f")).collect()
    full = df.select("text", log_fields(F.col("text"), full=True).alias("f")).collect()
    for row in prefix:
        m = PATTERN.match(row.text)
        assert (row.f is None) == (m is None)
        if m:
            assert row.f == list(m.groups())
    for row in full:
        m = PATTERN.fullmatch(row.text)
        assert (row.f is None) == (m is None)
        if m:
            assert row.f == list(m.groups())


def test_fixture_lines_parse_as_expected(spark):
    parsed = {r.line_id: r for r in parse_records(texts_df(spark, FIXTURE_LINES)).collect()}
    assert set(parsed) == set(range(1, 14)) | {16, 17, 18} - {17}
    assert parsed[6].date == "1995-07-31" and parsed[6].protocol is None
    assert parsed[7].method == "/only" and parsed[7].path == "/only" and parsed[7].offset_seconds is None
    assert parsed[8].method is None and parsed[8].path == "" and parsed[8].month == "1996-07"
    assert parsed[9].datetime is None and parsed[9].date is None
    assert parsed[10].path == "/a" and parsed[10].protocol == "b"
    assert parsed[11].host == "a.example" and parsed[11].size == 100
    assert parsed[12].request == 'GET /q="z" HTTP/1.0' and parsed[12].size is None
    assert parsed[13].size == 3_000_000_000
    assert parsed[4].size == 0 and parsed[5].size == 0
    assert parsed[16].datetime is None and parsed[16].size is None
    assert parsed[18].datetime == datetime.datetime(2024, 5, 1, 1, 2, 3)
    assert parsed[18].status == 99 and parsed[18].size is None and parsed[18].offset_seconds == 3600
    assert parsed[18].method == "GET" and parsed[18].path == "/tab"


def test_unparsed_lines_complete_the_parsed_ones(spark):
    df = texts_df(spark, FIXTURE_LINES)
    parsed = {r.line_id for r in parse_records(df).collect()}
    side = {r.line_id: r.reason for r in unparsed_lines(df).collect()}
    assert parsed.isdisjoint(side) and parsed | set(side) == set(range(1, len(FIXTURE_LINES) + 1))
    assert side[14] == "blank" and side[15] == "unparsed" and side[17] == "unparsed"


def test_raw_rows_are_whole_line_matches(spark):
    raw = {r.line_id: r for r in raw_records(texts_df(spark, FIXTURE_LINES)).collect()}
    assert len(raw) == len(FIXTURE_LINES)
    assert raw[11].host is None and raw[14].host is None and raw[15].host is None
    assert raw[4].size == "-" and raw[12].size == "n/a"
    rows = {r.line_id: r for r in warehouse_rows(raw_records(texts_df(spark, FIXTURE_LINES))).collect()}
    assert rows[4].size == 0 and rows[12].size is None and rows[13].size == 3_000_000_000
    assert rows[9].log_date == "31/Feb/1995" and rows[14].log_date is None


@pytest.mark.parametrize(
    "text,wall,offset",
    [
        ("01/Jul/1995:00:00:01 -0400", datetime.datetime(1995, 7, 1, 0, 0, 1), -14400),
        ("31/Jul/1995:23:30:00 -0400", datetime.datetime(1995, 7, 31, 23, 30), -14400),
        ("01/Aug/1995:08:00:00", datetime.datetime(1995, 8, 1, 8), None),
        ("07/mAy/2023:01:02:03 +0530", datetime.datetime(2023, 5, 7, 1, 2, 3), 19800),
        ("30/Feb/2024:00:00:00 +0000", None, None),
        ("01/Jan/2024:24:00:00 +0000", None, None),
        ("01/Jan/2024:23:59:60 +0000", None, None),
        ("01/Jan/2024:10:00:00 +2400", None, None),
        ("01/Jan/2024:10:00:00 +0075", None, None),
        ("01/Jan/2024:10:00:00 -0400 ", None, None),
        ("not-logged", None, None),
        ("", None, None),
    ],
)
def test_log_time(spark, text, wall, offset):
    row = spark.createDataFrame([(text,)], "t STRING").select(
        parse_log_time(F.col("t")).alias("w"), offset_seconds(F.col("t")).alias("o")
    ).first()
    assert row.w == wall
    if wall is not None:
        assert row.o == offset


def test_size_rules(spark):
    tokens = ["-", "0", "12", "-1", "12.5", "1e3", "n/a", "9223372036854775807", "9223372036854775808", "0012", "+5"]
    got = [r.s for r in spark.createDataFrame([(t,) for t in tokens], "t STRING")
           .select(size_value(F.col("t")).alias("s")).collect()]
    assert got == [0, 0, 12, -1, None, None, None, 9223372036854775807, None, 12, None]


def test_size_buckets_are_exact_at_powers_of_two(spark):
    sizes = [None, -5, 0, 1, 2, 3, 4, 1023, 1024, 2 ** 53 - 1, 2 ** 53, 2 ** 62, 2 ** 63 - 1]
    got = [r.b for r in spark.createDataFrame([(s,) for s in sizes], "s BIGINT")
           .select(size_bucket(F.col("s")).alias("b")).collect()]
    expected = [None, -1, -1] + [s.bit_length() - 1 for s in sizes[3:]]
    assert got == expected


def test_parsed_days_do_not_depend_on_session_time_zone(spark):
    df = texts_df(spark, FIXTURE_LINES)
    before = sorted((r.line_id, r.date) for r in parse_records(df).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted((r.line_id, r.date) for r in parse_records(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
