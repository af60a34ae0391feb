import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table, with columns whose names the operators use themselves."""

    def build(texts):
        rows = [(i, t, f"src{i % 2}", -1, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, shard string, lang string")

    return build
