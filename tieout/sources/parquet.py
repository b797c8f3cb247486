"""Read input tables stored in one folder as ``<name>.parquet``, each a file or a folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tieout.schemas import INPUT_TABLES, Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Read the input tables into a dict keyed by table name."""
    return {table.name: read_table(spark, data_dir, table) for table in tables}
