"""Where requests come from: referrers and user agents.

Some servers log ``"referrer" "agent"`` after the record. The parsed log leaves
this tail out; the reports here read it with the same single evaluation of the
record pattern. A tail may be missing or cut short, so reports on referrers only
need the first quoted text, and the report on agents needs a whole tail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import field, record_tail, request_path, request_tokens
from loglark.operators.parse import matched_records
from loglark.operators.topk import count_top_k

REFERRER = r'(?s)^ "(.*?)"(?: |\z)'
REFERRER_AND_AGENT = r'(?s)^ "(.*?)" "(.*)"\z'


def _read_tail(texts: DataFrame, pattern: str, group: int, name: str) -> DataFrame:
    """``status, path`` and one part of the tail, of records whose tail matches."""
    fields = matched_records(texts, (), tail=True)
    request = field(F.col("_f"), "request")
    return fields.select(
        field(F.col("_f"), "status").cast("int").alias("status"),
        request_path(request_tokens(request), request).alias("path"),
        F.explode(F.regexp_extract_all(record_tail(F.col("_f")), F.lit(pattern), group)).alias(name))


def top_agents(texts: DataFrame, n: int = 10) -> DataFrame:
    """The most frequent user agents, compared exactly; ``-`` and the empty one count."""
    return count_top_k(_read_tail(texts, REFERRER_AND_AGENT, 2, "agent"), "agent", "requests", n)


def referrer_domains(texts: DataFrame) -> DataFrame:
    """Requests per domain of http and https referrers, without user part and
    port and with A-Z lower-cased."""
    authority = F.regexp_extract("referrer", r"(?i)^https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    domain = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    requests = _read_tail(texts, REFERRER, 1, "referrer").select(domain.alias("domain"))
    return requests.groupBy("domain").agg(F.count(F.lit(1)).alias("requests")).where("domain <> ''")


def broken_links(texts: DataFrame) -> DataFrame:
    """Links to missing pages: 404 responses per referring page and requested path."""
    requests = _read_tail(texts, REFERRER, 1, "referrer")
    broken = requests.where((F.col("status") == 404) & ~F.col("referrer").isin("", "-"))
    return broken.groupBy("referrer", "path").agg(F.count(F.lit(1)).alias("requests"))
