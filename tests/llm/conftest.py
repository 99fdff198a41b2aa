import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_rows(small_sample) -> list[tuple[int, str]]:
    table = pq.read_table(
        f"{small_sample}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
