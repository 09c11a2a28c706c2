"""Merging server logs into daily ones, and moving an unquoted text table."""

import os

from loglark.plans import merging, migration
from loglark.sources import files


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_server_logs_are_merged_by_day(spark, tmp_dir, monkeypatch):
    # Lines made up for the test; the zone of "late" puts it on the next UTC day.
    line = 'h - - [{:02}/Jul/2023:{:02}:00:00 {}] "GET /{} HTTP/1.1" 200 10 "-" "agent"'
    a = ["\ufeff" + line.format(1, 5, "+0000", "first"), "no record", line.format(1, 23, "-0300", "late"), line.format(1, 5, "+0000", "third")]
    b = [line.format(1, 5, "+0000", "of b"), line.format(1, 4, "+0000", "early"), line.format(45, 4, "+0000", "undated")]
    write(f"{tmp_dir}/logs/_web%2F1/.old/_a%20+.log", "\n".join(a).encode())
    write(f"{tmp_dir}/logs/web2/b.log", "\n".join(b).encode() + b"\n")
    rows = merging.merge_server_logs(spark, f"{tmp_dir}/logs", f"{tmp_dir}/out").orderBy("day", "position").collect()
    path = lambda text: text.split('"')[1].removeprefix("GET /").removesuffix(" HTTP/1.1")
    assert [(r.day, r.position, r.server, path(r.text)) for r in rows] == [
        ("2023-07-01", 1, "web2", "early"), ("2023-07-01", 2, "web/1", "first"), ("2023-07-01", 3, "web/1", "third"),
        ("2023-07-01", 4, "web2", "of b"), ("2023-07-02", 1, "web/1", "late")]
    for day in ("2023-07-01", "2023-07-02"):
        folder = f"{tmp_dir}/out/days/day={day}"
        written = "".join(open(f"{folder}/{name}").read() for name in sorted(os.listdir(folder)) if name.startswith("part-"))
        assert written.splitlines() == [r.text for r in rows if r.day == day]
    aside = spark.read.parquet(f"{tmp_dir}/out/set_aside").collect()
    assert sorted((r.file, r.reason) for r in aside) == [("_web%2F1/.old/_a%20+.log", "unparsed"), ("web2/b.log", "undated")]


def test_a_day_in_many_tasks_is_numbered_without_gaps(spark, tmp_dir):
    for server in range(3):
        write(f"{tmp_dir}/logs/s{server}/x.log", b"".join(
            b'h - - [%02d/Jul/2023:%02d:%02d:00 +0000] "GET /%d HTTP/1.1" 200 1\n' % (1 + k // 900, k % 24, k % 60, k) for k in range(1000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = merging.merge_server_logs(spark, f"{tmp_dir}/logs", f"{tmp_dir}/out").orderBy("day", "position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.position for r in rows] == [*range(1, 2701), *range(1, 301)]
    assert [(r.instant, r.server) for r in rows] == sorted((r.instant, r.server) for r in rows)


def test_places_ascend_across_the_ranges_of_a_file(spark, tmp_dir):
    lines = ["\ufefffirst", "", "x" * 90, *(f"line {k}" for k in range(200))]
    write(f"{tmp_dir}/logs/a%41/_f", "\n".join(lines).encode())
    for keep, first in ((True, "\ufefffirst"), (False, "first")):
        rows = files.read_placed_lines(spark, f"{tmp_dir}/logs", keep_mark=keep, split_bytes=50).collect()
        assert [r.text for r in sorted(rows, key=lambda r: r.place)] == [first, *lines[1:]]
        assert {r.file for r in rows} == {"a%41/_f"} and len({r.place for r in rows}) == len(lines)


def test_an_unquoted_table_keeps_every_value(spark, tmp_dir):
    old = f"{tmp_dir}/old"
    write(f"{old}/log_date=07%2FMay%2F2023/part-0", (
        '\ufeffh\t-\t\\N\t"GET\t/a\\N \\ " \t200\t5\n' "h\t\t \t\\N\t\\N\t\\N\n" "\t\t\t\t404\t0\n").encode())
    write(f"{old}/log_date=__HIVE_DEFAULT_PARTITION__/part-0", b"\\N\t\\N\t\\N\t\\N\t\\N\t\\N\n" * 2 + b"too\tfew\n")
    write(f"{old}/log_date=07%2FMay%2F2023/_marker", b"not a row\n")
    report = migration.migrate_text_table(spark, old, "migrated_rows", f"{tmp_dir}/new")
    assert {r.log_date: (r.old_rows, r.new_rows) for r in report.collect()} == {"07/May/2023": (3, 3), None: (3, 3)}
    day, none = "07/May/2023", (None,) * 7
    got = [tuple(r) for r in spark.table("migrated_rows").collect()]
    assert sorted(got, key=repr) == sorted([
        ("\ufeffh", "-", None, '"GET\t/a\\N \\ " ', 200, 5, day), ("h", "", " ", None, None, None, day), ("", "", "", "", 404, 0, day),
        none, none, (None, None, None, "too\tfew", None, None, None)], key=repr)
