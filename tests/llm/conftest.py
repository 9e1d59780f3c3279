import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(tiny_data, tmp_path_factory) -> str:
    """Return a data directory whose text tables have the usual schemas but no rows."""
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{tiny_data}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.fixture
def small_batches(settings) -> None:
    """Force blocks and tiles to span multiple Arrow batches, as they do with large inputs."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
