import pytest

from ratekit.workspace import Workspace


@pytest.fixture
def ws(spark):
    return Workspace.create(spark, "llm-test")


@pytest.fixture
def make_docs(spark):
    """Documents with the usual columns, plus one whose name clashes with an operator's own."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, digest string")
    return build
