import pytest

TEXT = "doc_id long, text string"


@pytest.fixture
def table(spark):
    """Small table of (doc_id, text) with an extra column whose name clashes with results."""
    def make(rows, schema=TEXT):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "'x' as n_words", "'y' as component")
    return make


@pytest.fixture
def words():
    """Distinct made-up words: ``words(3, 5)`` is ``w3 w4``."""
    return lambda a, b: " ".join(f"w{i}" for i in range(a, b))
