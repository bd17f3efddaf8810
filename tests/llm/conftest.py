import pytest

from tests.conftest import data_root, scratch_dir, spark  # noqa: F401

@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents with a clashing extra column from a list of (doc_id, text)."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
