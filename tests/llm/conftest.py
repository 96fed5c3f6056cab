import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs; its other columns carry names that operators
    use for their results."""
    def make(rows):
        schema = "doc_id long, text string, score string, print string, ids string, start string, spans string, n_lines string"
        return spark.createDataFrame([(i, t, *"abcdef") for i, t in rows], schema)

    return make
