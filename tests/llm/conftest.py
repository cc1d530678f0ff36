import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tillhouse.sources.tables import table_path


@pytest.fixture
def odd_documents(spark):
    """Edge cases: null, empty and very long texts, null and duplicate ids, duplicate rows and conflicting columns."""
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture(scope="session")
def empty_data_dir(data_dir, tmp_path_factory):
    """Directory of empty corpus tables with the same schemas as the sample tables."""
    empty_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(table_path(data_dir, name)).empty_table(),
            table_path(empty_dir, name),
        )
    return empty_dir
