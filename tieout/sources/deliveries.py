"""Line-level validation of delivered CSV files, stored one per row with their full content.

An invalid file or line never fails the job: it gets a rejection reason so that the caller can
quarantine it. Validation uses only column expressions, and the lines of a large file are
repartitioned across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tieout.functions.amounts import or_zero
from tieout.functions.csv_text import (
    join_fields,
    parse_value,
    plain_amount,
    split_fields,
)
from tieout.functions.frames import alias_columns
from tieout.functions.grading import first_match
from tieout.schemas import INPUT_TABLES, TEXT, Table

LOADED = "LOADED"
UNKNOWN_FILE = "UNKNOWN FILE"
BAD_HEADER = "BAD HEADER"
BAD_LINE = "BAD LINE"
BAD_VALUE = "BAD VALUE"
NO_KEY = "NO KEY"

ARRIVAL_COLUMNS = ("received_at", "file_id", "line_no")
LINE_KEY = ("file_id", "line_no")

_LINES_PER_CHUNK = 10_000


def _normalized_content() -> Column:
    return F.replace("content", F.lit("\r\n"), F.lit("\n"))


def _strip_byte_order_mark(header: Column) -> Column:
    return F.regexp_replace(header, "\\A\ufeff", "")


def _case_by_table(build_expr: Callable[[Table], Column]) -> Column:
    """Build a CASE expression with one branch per table's file name; null if none matches."""
    file_name = F.col("file_name")
    return first_match(
        (file_name == table.file_name, build_expr(table)) for table in INPUT_TABLES
    )


def _with_file_status(files_df: DataFrame) -> DataFrame:
    header = _strip_byte_order_mark(F.substring_index(_normalized_content(), "\n", 1))
    actual = F.col("names")
    expected = F.col("expected")
    return files_df.withColumns(
        {
            "names": F.coalesce(split_fields(header), F.array()),
            "expected": _case_by_table(lambda table: F.lit(table.columns)),
        }
    ).withColumn(
        "status",
        first_match(
            [(expected.isNull(), UNKNOWN_FILE), (actual != expected, BAD_HEADER)],
            LOADED,
        ),
    )


def header_check(files_df: DataFrame) -> DataFrame:
    """Report the file name or header error of each rejected file, for its sender to fix."""
    actual = F.col("names")
    expected = F.col("expected")
    missing = F.array_except(expected, actual)
    problem = first_match(
        [
            (expected.isNull(), UNKNOWN_FILE),
            (missing == expected, "NO HEADER"),
            (F.size(missing) > 0, "MISSING COLUMNS"),
            (F.size(actual) > F.size(expected), "EXTRA COLUMNS"),
        ],
        "WRONG ORDER",
    )
    missing_names = F.when(F.size(missing) > 0, F.array_join(missing, ","))
    rejected_df = _with_file_status(files_df).filter(F.col("status") != LOADED)
    return rejected_df.select(
        "file_id",
        "file_name",
        *alias_columns(problem=problem, missing_columns=missing_names),
    )


def _find_bad_values(table: Table) -> Column:
    checks = []
    for position, column in enumerate(table.schema):
        if column.dataType != TEXT:
            raw_value = F.col("fields")[position]
            is_invalid = (raw_value != "") & parse_value(
                raw_value, column.dataType
            ).isNull()
            error = F.struct(
                *alias_columns(column_name=F.lit(column.name), raw_value=raw_value)
            )
            checks.append(F.when(is_invalid, error))
    return F.array_compact(F.array(*checks))


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per header and non-empty data line, parsed into ``fields``.

    ``reason`` is null for valid lines. Otherwise it is the status of a rejected file,
    ``BAD LINE`` for malformed quoting or a wrong field count, or ``BAD VALUE``, with the
    values that fail type validation listed in ``bad_values``.
    """
    lines_df = _with_file_status(files_df).select(
        "file_id",
        "file_name",
        "received_at",
        "status",
        F.size("expected").alias("n_columns"),
        F.posexplode(F.split(_normalized_content(), "\n")).alias("position", "line"),
    )
    is_loaded = F.col("status") == LOADED
    is_well_formed = is_loaded & (F.size("fields") == F.col("n_columns"))
    reason = first_match(
        [
            (~is_loaded, F.col("status")),
            (F.col("line_no") == 1, None),
            (F.col("bad_values").isNull(), BAD_LINE),
            (F.size("bad_values") > 0, BAD_VALUE),
        ]
    )
    return (
        lines_df.filter((F.col("position") == 0) | (F.col("line") != ""))
        .repartition("file_id", F.floor(F.col("position") / _LINES_PER_CHUNK))
        .withColumns(
            {"line_no": F.col("position") + 1, "fields": split_fields(F.col("line"))}
        )
        .withColumn(
            "bad_values",
            F.when(is_well_formed & _is_record(), _case_by_table(_find_bad_values)),
        )
        .withColumn("reason", reason)
        .drop("position", "n_columns")
    )


def _is_record() -> Column:
    return F.col("line_no") > 1


def _is_accepted() -> Column:
    return _is_record() & F.col("reason").isNull()


def reject_missing_keys(lines_df: DataFrame) -> DataFrame:
    """Reject otherwise valid lines as ``NO KEY`` if any merge key field is empty."""

    def has_empty_key_field(table: Table) -> Column:
        key_fields = [
            F.col("fields")[table.columns.index(name)] for name in table.merge_key
        ]
        return F.array_contains(F.array(*key_fields), "")

    no_key_reason = F.when(
        _is_accepted(), F.when(_case_by_table(has_empty_key_field), NO_KEY)
    )
    return lines_df.withColumn("reason", F.coalesce("reason", no_key_reason))


def filter_files_for_tables(files_df: DataFrame, *tables: Table) -> DataFrame:
    """Return the rows whose ``file_name`` matches one of the given tables."""
    return files_df.filter(
        F.col("file_name").isin([table.file_name for table in tables])
    )


def file_outcomes(lines_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected data lines."""
    return lines_df.groupBy("file_id", "file_name", "status").agg(
        F.count_if(_is_accepted()).alias("n_accepted"),
        F.count_if(_is_record() & F.col("reason").isNotNull()).alias("n_rejected"),
    )


def get_accepted_rows(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return a table's accepted lines cast to its schema, followed by ``ARRIVAL_COLUMNS``."""
    typed_columns = []
    for position, column in enumerate(table.schema):
        raw_value = F.col("fields")[position]
        typed_columns.append(
            F.when(raw_value != "", raw_value)
            .try_cast(column.dataType)
            .alias(column.name)
        )
    return (
        filter_files_for_tables(lines_df, table)
        .filter(_is_accepted())
        .select(*typed_columns, *ARRIVAL_COLUMNS)
    )


def quarantined_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines and all lines of rejected files, headers included, with the reason."""
    return lines_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "line_no", "reason", "line", "bad_values"
    )


def _explode_line_errors(lines_df: DataFrame) -> DataFrame:
    line_error = F.struct(
        *alias_columns(column_name=F.lit("*"), raw_value=F.col("line"))
    )
    return lines_df.filter((F.col("status") == LOADED) & _is_record()).select(
        *LINE_KEY,
        "file_name",
        F.inline(F.coalesce("bad_values", F.array(line_error))),
        "reason",
    )


def rejected_values(lines_df: DataFrame) -> DataFrame:
    """Return the values in loaded files that fail type validation.

    A malformed line is reported once, with the column name ``*``.
    """
    return _explode_line_errors(lines_df).drop("file_name")


def repair_amounts(lines_df: DataFrame) -> DataFrame:
    """Return rejected prices and amounts with the value parsed after stripping their formatting.

    The repaired value is null if it still does not fit the column's type: nothing is rounded
    or guessed.
    """

    def case_by_decimal_column(build_expr: Callable[[DecimalType], Column]) -> Column:
        return first_match(
            (
                (F.col("file_name") == table.file_name)
                & (F.col("column_name") == column.name),
                build_expr(column.dataType),
            )
            for table in INPUT_TABLES
            for column in table.schema
            if isinstance(column.dataType, DecimalType)
        )

    repaired = case_by_decimal_column(
        lambda data_type: parse_value(F.col("plain"), data_type)
    )
    return (
        _explode_line_errors(lines_df)
        .filter(case_by_decimal_column(lambda _: F.lit(True)))
        .withColumn("plain", plain_amount(F.col("raw_value")))
        .select(
            *LINE_KEY,
            "column_name",
            "raw_value",
            repaired.cast("decimal(16,4)").alias("repaired_value"),
        )
    )


def with_cleaned_line(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``cleaned`` text, and the sum of its prices and amounts as ``line_total``.

    Valid lines are unchanged. Rejected lines get null unless all their bad values can be repaired.
    """

    def repair_fields(table: Table) -> Column:
        fields = []
        for position, column in enumerate(table.schema):
            raw_value = F.col("fields")[position]
            normalized = (
                plain_amount(raw_value)
                if isinstance(column.dataType, DecimalType)
                else raw_value
            )
            is_valid = (raw_value == "") | parse_value(
                normalized, column.dataType
            ).isNotNull()
            fields.append(F.when(is_valid, normalized))
        return F.array(*fields)

    def sum_decimal_fields(table: Table) -> Column:
        indexed_types = enumerate(column.dataType for column in table.schema)
        amounts = [
            usable_fields[i].try_cast(dtype)
            for i, dtype in indexed_types
            if isinstance(dtype, DecimalType)
        ]
        return sum(map(or_zero, amounts), F.lit(0)).cast("decimal(18,4)")

    reason = F.col("reason")
    usable_fields = F.col("usable")
    repaired = F.when(reason == BAD_VALUE, _case_by_table(repair_fields))
    all_fields_valid = F.forall(usable_fields, lambda field: field.isNotNull())
    original_line = F.when(_is_record(), F.col("line")).otherwise(
        _strip_byte_order_mark(F.col("line"))
    )
    cleaned = F.when(reason.isNull(), original_line).when(
        all_fields_valid, join_fields(usable_fields)
    )
    return (
        lines_df.withColumn(
            "usable", F.when(_is_accepted(), F.col("fields")).otherwise(repaired)
        )
        .withColumns(
            {
                "cleaned": cleaned,
                "line_total": F.when(
                    all_fields_valid, _case_by_table(sum_decimal_fields)
                ),
            }
        )
        .drop("usable")
    )
