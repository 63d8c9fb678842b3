import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import create_isolated_session


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so joins shuffle as they would on a large corpus."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@pytest.fixture(scope="session")
def sample_texts(tiny_dir: str) -> list[str]:
    return (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
