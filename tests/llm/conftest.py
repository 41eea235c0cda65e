import pytest

from acquaint.sources.workspace import stage_as_parquet
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="session")
def odd_docs(spark):
    return stage_as_parquet(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage_as_parquet(make_documents_df(spark, []))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
