"""loglark: web-server access-log analytics on Spark.

The package turns landed access-log lines (Common Log Format, optionally with
referrer and agent) into typed DataFrames, loads them into a day-partitioned,
host-bucketed warehouse table, and answers the usual traffic questions with
Spark SQL and the DataFrame API.

Layout:

- ``functions``: Column expressions (decoding, the log pattern, time, request
  and size rules). Everything stays inside Spark's JVM code generation.
- ``sources``: readers and writers (landing tables, raw text directories,
  the warehouse table, CSV and TSV exports).
- ``operators``: DataFrame -> DataFrame building blocks (parsing, analyses,
  sessions, sketches, learning).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the parse and counts.
"""

__version__ = "0.1.0"
