import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Rows made up for the tests: null and empty texts, ties, repeats, columns
    whose names clash with those of results."""
    rows = [(1, None), (2, ""), (3, "  \n\t "), (4, "word"), (5, "WORD"), (6, "a " * 300_000), (7, "É é"), (8, "É é"),
            (9, "x" * 200_000), (10, "\U0001F600 ok")]
    schema = "doc_id BIGINT, text STRING, score STRING, kept STRING, length STRING, spans STRING, _hash STRING"
    return spark.createDataFrame([(*r, "s", None, "l", "m", "h") for r in rows], schema)


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.where("doc_id < 0")
