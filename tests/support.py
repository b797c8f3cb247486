"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tieout.schemas import DATE, FEED_FILES, INPUT_TABLES, TIMESTAMP, VARIANCE_LIMITS
from tieout.sources.parquet import table_path

ALL_TABLES = (*INPUT_TABLES, FEED_FILES, VARIANCE_LIMITS)

PRICE = "price_date security_id close_price"
TXN_COLUMNS = "txn_id txn_date account_id security_id amount"
GL = "gl_id entry_date account_id security_id debit credit"
BUDGET_COLUMNS = "month department category budget_amount actual_amount"


class JobMetrics(NamedTuple):
    """Execution metrics for a Spark job."""

    stages: int
    rows_read: int


def day(day_number):
    """Return the given day of March 2025. Out-of-range days roll over into adjacent months."""
    return date(2025, 3, 1) + timedelta(day_number - 1)


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if data_type == DATE and isinstance(value, int):
        return day(value)
    if data_type == TIMESTAMP and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def build_arrow_table(table, columns, rows):
    """Build an Arrow table with the schema of ``table`` from rows of the named columns.

    Dates may be given as integers, which are converted with ``day``.
    """
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    typed_columns = {
        column.name: [
            _coerce_value(record.get(column.name), column.dataType)
            for record in records
        ]
        for column in table.schema
    }
    return pa.Table.from_pydict(typed_columns, to_arrow_schema(table.schema))


def build_table(spark, table, columns="", *rows):
    """Return the result of ``build_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(build_arrow_table(table, columns, rows), table.schema)


def write_tables(data_dir, rows_by_name):
    """Write full rows to ``data_dir`` as Parquet tables. Omitted tables are written empty."""
    for table in ALL_TABLES:
        arrow_table = build_arrow_table(
            table, " ".join(table.columns), rows_by_name.get(table.name, [])
        )
        pq.write_table(arrow_table, table_path(data_dir, table))
    return str(data_dir)


def make_feed_file_row(file_id, table, *lines, received_at="2025-03-24 09:00:00"):
    """Build a ``feed_files`` row for a CSV file with a valid table header and the given lines."""
    return (
        file_id,
        table.file_name,
        received_at,
        "\n".join([",".join(table.columns), *lines]),
    )


def feed(make, *files):
    """Build a ``feed_files`` DataFrame from the given rows."""
    return make(FEED_FILES, " ".join(FEED_FILES.columns), *files)


def values(df, columns="*"):
    """Collect the named columns in row order, as tuples or as scalars for a single column."""
    rows = df.select(*columns.split()).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def row_multiset(df, columns="*"):
    """Return ``values`` as a multiset for order-independent comparison."""
    return Counter(values(df, columns))


def local_path(location):
    """Convert a store location to a local filesystem path."""
    return Path(location.removeprefix("file:"))


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame's columns and rows match the SQL result, and return the row count.

    Double columns are compared with a small tolerance; all others must match exactly.
    """
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    actual = [tuple(row) for row in df.collect()]
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def project(row, select_doubles):
        return tuple(
            value
            for value, is_double in zip(row, double_mask)
            if is_double == select_doubles
        )

    actual_counts, expected_counts = (
        Counter(project(row, False) for row in rows) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"extra {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    if any(double_mask):
        expected_doubles = {project(row, False): project(row, True) for row in expected}
        for row in actual:
            assert project(row, True) == pytest.approx(
                expected_doubles[project(row, False)], 1e-7, 1e-6
            ), row
    return len(actual)
