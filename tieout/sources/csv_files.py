"""Read and write the six input tables as CSV with headers, each a file or a folder of part files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tieout.functions.csv_text import parse_value
from tieout.scaling.actions import run_concurrently
from tieout.schemas import INPUT_TABLES, TEXT, Table
from tieout.sources import files
from tieout.sources.csv_parts import split_into_parts

# Spark substitutes its null marker only for unquoted empty fields. Using a sentinel that never
# occurs in the data (two Unicode noncharacters) preserves quoted empty fields as empty strings.
_NULL_MARKER = "\ufdd0\ufdd1"

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, NUL characters would be dropped.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class InputError(ValueError):
    """Raised when an input is missing or lacks required columns."""


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV that round-trips losslessly, including whitespace and empty strings."""
    if len(df.columns) - len(partition_by) < 2:
        raise ValueError(
            "CSV needs two columns, or a null would be an empty line and get lost"
        )
    string_df = df.select([df[name].cast(TEXT) for name in df.columns])
    string_df.write.partitionBy(*partition_by).csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTE_OPTIONS,
    )


def csv_reader(spark: SparkSession, *, multiline: bool = True) -> DataFrameReader:
    """Return a CSV reader that validates each file's header and fails fast on malformed records."""
    return spark.read.format("csv").options(
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        **_QUOTE_OPTIONS,
    )


@dataclass(frozen=True)
class CsvFolder:
    """A folder with one ``<table>.csv`` per input table.

    ``file_names`` maps table names to file names for sources that use different ones. Large files
    are split across tasks. A parallel scan first checks for multiline quoted fields, and a single
    file that contains any is split into parts at record boundaries. Setting ``multiline`` skips
    this detection: if true, each file is read by one task; if false, files can be split at any
    line break.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    multiline: bool | None = None

    def path(self, table: Table) -> str:
        """Return the input path for a table."""
        return f"{self.folder.rstrip('/')}/{self.file_names.get(table.name, table.file_name)}"

    def export(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the six input tables to the folder. Their paths must not already exist."""
        run_concurrently(
            self.spark,
            lambda table: write_csv(tables[table.name], self.path(table)),
            INPUT_TABLES,
        )

    def read_typed(self, table: Table, *extra_cols: Column) -> DataFrame:
        """Read a table with its declared schema, plus ``extra_cols`` such as file metadata.

        Columns are resolved by name. A value that cannot be cast to its type fails the job,
        since loading it as null would make it look like a missing price or amount.
        """
        raw_df = self._load(table)
        typed_cols = [
            _cast_column(schema_field, self.path(table))
            for schema_field in table.schema
        ]
        return raw_df.select(*typed_cols, *extra_cols)

    def read_all(self) -> dict[str, DataFrame]:
        """Read the six input tables with their declared schemas, keyed by table name."""
        dfs = run_concurrently(self.spark, self.read_typed, INPUT_TABLES)
        return {table.name: df for table, df in zip(INPUT_TABLES, dfs)}

    def read_inferred(self, table: Table) -> DataFrame:
        """Read a table with schema inference. Empty strings are loaded as null."""
        return self._load(table, inferSchema=True, nullValue="")

    def _load(self, table: Table, **options: object) -> DataFrame:
        path = self.path(table)
        if not files.exists(self.spark, path):
            raise InputError(f"the input for {table.name} is missing: {path}")
        source_path, multiline = path, self.multiline
        if multiline is None:
            source_path, multiline = _prepare_parallel_source(self.spark, path)
        df = (
            csv_reader(self.spark, multiline=multiline)
            .options(**options)
            .load(source_path)
        )
        missing_cols = [name for name in table.columns if name not in df.columns]
        if missing_cols:
            raise InputError(f"{path} lacks the columns {', '.join(missing_cols)}")
        return df


def _prepare_parallel_source(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Return the path to use for a parallel read and whether to read it in multiline mode."""
    lines_df = spark.read.text(path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if lines_df.filter(F.col("_metadata.file_size") > max_partition_bytes).isEmpty():
        return path, True
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    if lines_df.filter(n_quotes % 2 == 1).isEmpty():
        return path, False
    return split_into_parts(spark, path, max_partition_bytes), True


def _cast_column(schema_field: StructField, path: str) -> Column:
    raw_value = F.col(schema_field.name)
    if schema_field.dataType == TEXT:
        return raw_value
    error_prefix = f"{path}: {schema_field.name} must be a {schema_field.dataType.simpleString()} but is "
    parsed_value = F.coalesce(
        parse_value(raw_value, schema_field.dataType, subseconds=True),
        F.raise_error(F.concat(F.lit(error_prefix), raw_value)),
    )
    return F.when(raw_value != "", parsed_value).alias(schema_field.name)
