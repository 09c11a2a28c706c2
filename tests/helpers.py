"""Shared comparison helpers."""

import datetime
import decimal
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_multiset(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("log_lines", "log_batches", "processed_logs", "host_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_metadata(df) -> str:
    """Metadata of the file scans of a DataFrame's physical plan (pushed
    filters, partition filters, selected buckets, read schema)."""
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if hasattr(leaf, "metadata"):
            try:
                out.append(str(leaf.metadata()))
            except Exception:
                out.append(str(leaf))
    return "\n".join(out)
