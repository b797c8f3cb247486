"""Fixtures for the corpus operator tests."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def frame(spark):
    """``frame("a long, b string", *rows)`` builds a DataFrame coalesced to two partitions."""

    def create_df(ddl, *rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return spark.createDataFrame(table, schema).coalesce(2)

    return create_df


@pytest.fixture(scope="session")
def numbered(frame):
    """``numbered(texts)`` builds a documents DataFrame with each text's index as its ``doc_id``."""
    return lambda texts: frame("doc_id long, text string", *enumerate(texts))
