"""Load the six input tables into a store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.operators.quality import row_counts
from tieout.scaling.actions import run_concurrently
from tieout.schemas import INPUT_TABLES, Table
from tieout.sources import files
from tieout.sources.csv_files import CsvFolder
from tieout.sources.parquet import table_path
from tieout.sources.scratch import materialize
from tieout.sources.store import RegisterFiles, Overwrite, Store

REFUSED_SUFFIX = "_refused"

_LAYOUT_COLUMNS = {
    table.name: table.key[0] for table in INPUT_TABLES if table.date_column
}


def read_stored_table(store: Store, table: Table) -> DataFrame:
    """Read a stored input table, casting it to the declared schema if its types differ."""
    df = store.read(table.name)
    if df.schema == table.schema:
        return df
    return df.select([F.col(field.name).cast(field.dataType) for field in table.schema])


def read_stored_tables(store: Store, *tables: Table) -> list[DataFrame]:
    """Read several stored input tables, in the order given."""
    return [read_stored_table(store, table) for table in tables]


def read_stored_inputs(store: Store) -> dict[str, DataFrame]:
    """Read all six stored input tables, keyed by name."""
    return {table.name: read_stored_table(store, table) for table in INPUT_TABLES}


def register_parquet_tables(data_dir: str, store: Store, *tables: Table) -> None:
    """Register existing Parquet tables in a store without copying them."""
    store.commit(
        {
            table.name: RegisterFiles([table_path(data_dir, table)], table.schema)
            for table in tables
        }
    )


def refresh_tables(tables: Mapping[str, DataFrame], store: Store) -> None:
    """Overwrite stored tables in a single commit, without filtering or deduplicating rows.

    Tables with a date column are sorted within partitions by their first key column. This needs
    no shuffle and lets a merge skip the dates and IDs that it does not affect.
    """
    sorted_tables = {
        name: (
            df.sortWithinPartitions(_LAYOUT_COLUMNS[name])
            if name in _LAYOUT_COLUMNS
            else df
        )
        for name, df in tables.items()
    }
    store.commit({name: Overwrite(df) for name, df in sorted_tables.items()})


def apply_declared_schemas(store: Store, *tables: Table) -> None:
    """Rewrite tables loaded with inferred types to their declared schemas, so changes match."""
    if mismatched_tables := [
        table for table in tables if store.read(table.name).schema != table.schema
    ]:
        refresh_tables(
            {
                table.name: read_stored_table(store, table)
                for table in mismatched_tables
            },
            store,
        )


def load_inferred(inputs: CsvFolder, store: Store) -> DataFrame:
    """Overwrite the six tables from CSV using schema inference, and return a column profile."""
    dfs = run_concurrently(store.spark, inputs.read_inferred, INPUT_TABLES)
    refresh_tables({table.name: df for table, df in zip(INPUT_TABLES, dfs)}, store)
    return union_by_name(
        _describe_columns(table.name, store.read(table.name)) for table in INPUT_TABLES
    )


def _describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    positional_df = df.toDF(*[str(index) for index in range(len(df.columns))])
    column_stats = [
        F.struct(
            *alias_columns(
                tbl=F.lit(table_name),
                column_name=F.lit(name),
                column_no=F.lit(index + 1),
            ),
            *alias_columns(
                inferred_type=F.lit(data_type), n_values=F.count(str(index))
            ),
            (F.count("*") - F.count(str(index))).alias("n_nulls"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return positional_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def setup_tables(inputs: CsvFolder, store: Store) -> DataFrame:
    """Recreate the six tables from CSV with their declared types and keys, and return row counts.

    Rows are deduplicated by key: the first in input order is loaded and the rest are written to
    ``<table>_refused``. Rows with a null in their key are always loaded.
    """
    imports = run_concurrently(
        store.spark,
        lambda table: _import_keyed_table(inputs, table, store),
        INPUT_TABLES,
    )
    store.commit(
        {
            name: change
            for table_changes in imports
            for name, change in table_changes.items()
        }
    )
    rejected = {
        table.name: store.read(table.name + REFUSED_SUFFIX) for table in INPUT_TABLES
    }
    rejected_counts = row_counts(rejected).withColumnRenamed("n_rows", "n_refused")
    return row_counts(read_stored_inputs(store)).join(rejected_counts, "tbl")


def _import_keyed_table(
    inputs: CsvFolder, table: Table, store: Store
) -> dict[str, RegisterFiles]:
    """Write loaded rows and rejected duplicates to separate partitions in a single pass."""
    if table.key:
        # The ID increases within each file split, so the three fields together give input order.
        position = F.struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("counter"),
        )
        df = materialize(inputs.read_typed(table, position.alias("position")))
        duplicate_keys = materialize(
            df.filter(all_not_null(*table.key))
            .groupBy(*table.key)
            .agg(*alias_columns(first=F.min("position"), n_rows=F.count("*")))
            .filter(F.col("n_rows") > 1)
        )
        df = df.join(duplicate_keys, list(table.key), "left")
        should_load = F.col("first").isNull() | (F.col("position") == F.col("first"))
    else:
        df = inputs.read_typed(table)
        should_load = F.lit(True)
    output_dir = store.new_folder(table.name)
    flagged_df = df.select(*table.columns, should_load.alias("loaded"))
    sorted_df = flagged_df.sortWithinPartitions("loaded", *table.key[:1])
    sorted_df.write.partitionBy("loaded").parquet(output_dir)
    partitions = {
        table.name: "loaded=true",
        table.name + REFUSED_SUFFIX: "loaded=false",
    }
    written_names = files.list_names(store.spark, output_dir)
    return {
        name: RegisterFiles(
            [f"{output_dir}/{partition}"] if partition in written_names else [],
            table.schema,
        )
        for name, partition in partitions.items()
    }
