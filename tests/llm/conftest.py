from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from swipesift.llm.queries import load_default_tokenizer
from swipesift.llm.tokenizer import WordTokenizer
from tests.llm.corpus import uses_python_udf


@pytest.fixture(scope="session")
def tokenizer() -> WordTokenizer:
    return load_default_tokenizer()


@pytest.fixture
def only_built_ins(monkeypatch) -> Iterator[None]:
    """Fail if any intermediate result that the test writes to Parquet uses a Python UDF."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **options) -> None:
        assert not uses_python_udf(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    yield
