import pytest

from dimforge.llm.common import importable

SCHEMA = "doc_id long, text string, lang string, row_id long"


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a table of documents with columns that the operators don't know."""
    importable(spark)

    def build(*values, ids=None):
        rows = [(i, v, "en", 7) for i, v in zip(ids or range(len(values)), values)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
