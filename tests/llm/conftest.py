import pytest

from edgewise.llm.blocks import BLOCK_BYTES
from edgewise.plans.settings import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, write_corpus


@pytest.fixture
def in_small_pieces(spark):
    """Split a small corpus into many blocks, partitions and Arrow batches; disable auto-broadcast."""
    settings = {
        BLOCK_BYTES: "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)
