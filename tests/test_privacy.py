"""Pseudonyms against the standard library's HMAC."""

import hashlib
import hmac

import pytest

from loglark.operators import privacy


@pytest.mark.parametrize("key", [b"k", b"a key of more than sixty-four bytes, made up for the test" * 2])
def test_pseudonyms_are_keyed_digests(spark, key):
    rows = [(1, "a.example", "-", "/p?q=1#f"), (2, "A.example", "zoë", "/p#f"), (3, "a.example", "", "/")]
    parsed = spark.createDataFrame(rows, "line_id BIGINT, host STRING, user STRING, path STRING").selectExpr(
        "*", "timestamp_ntz'2023-07-01 00:00:00' AS datetime", "200 AS status", "1L AS size")
    got = {r.line_id: r for r in privacy.anonymised_log(parsed, key).collect()}

    def digest(text):
        return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    for line_id, host, user, _ in rows:
        assert got[line_id].host_id == digest("host " + host)
        assert got[line_id].user_id == ("-" if user == "-" else digest("user " + user))
    assert [got[k].resource for k in (1, 2, 3)] == ["/p", "/p", "/"]


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError):
        privacy.anonymised_log(spark.range(1), b"")
