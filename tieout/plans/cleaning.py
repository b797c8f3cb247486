"""Validate a folder of CSV files and write cleaned, loadable copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.functions.grading import first_match
from tieout.sources import deliveries
from tieout.sources.delivery_folders import read_delivery_folder
from tieout.sources.scratch import materialize
from tieout.sources.store import Overwrite, Store
from tieout.sources.task_files import write_text_files

FILE_VERDICTS = "file_verdicts"
FAILURE_LOG = "failure_log"
REFUSED = "REFUSED"


def clean_folder(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Validate every file under ``input_dir`` and write a cleaned copy unless it is rejected.

    A copy contains the header followed, in input order, by the valid lines and those whose only
    error was amount formatting. Source files are not modified, and an invalid file does not
    affect the others.

    ``output_dir`` is a store. Its ``failure_log`` records the location and reason for every
    rejected file, line and value, along with any repair. Its ``file_verdicts``, which is returned,
    lists each ``cleaned_path``. Every run writes its copies to a new folder.
    """
    result_store = Store(spark, output_dir)
    cleaned_dir = result_store.new_folder("cleaned")
    files = materialize(read_delivery_folder(spark, input_dir))
    paths = files.select("file_id", "path")
    header_errors = deliveries.header_check(files).drop("file_name")
    parsed = deliveries.with_cleaned_line(deliveries.parse_lines(files))
    lines = materialize(parsed.join(paths, "file_id"))

    output_columns = alias_columns(
        position=F.col("line_no"), text=F.concat("cleaned", F.lit("\r\n"))
    )
    write_text_files(
        lines.filter(all_not_null("cleaned")).select("path", *output_columns),
        cleaned_dir,
    )
    tables = {
        FILE_VERDICTS: _build_file_verdicts(lines, header_errors, cleaned_dir),
        FAILURE_LOG: paths.join(_build_failure_log(lines, header_errors), "file_id"),
    }
    result_store.commit(
        {name: Overwrite(df, file_format) for name, df in tables.items()}
    )
    return result_store.read(FILE_VERDICTS)


def _build_file_verdicts(
    lines: DataFrame, header_errors: DataFrame, cleaned_dir: str
) -> DataFrame:
    is_record = F.col("line_no") > 1
    is_retained = all_not_null("cleaned")
    is_rejected = all_not_null("reason")
    aggregations = {
        "n_sound": F.count_if(is_record & ~is_rejected),
        "n_repaired": F.count_if(is_rejected & is_retained),
        "n_lost": F.count_if(is_record & ~is_retained),
        "control_total": or_zero(F.sum("line_total")).cast("decimal(28,4)"),
    }
    verdict = first_match(
        [
            (all_not_null("problem"), REFUSED),
            (F.col("n_lost") > 0, "INCOMPLETE"),
            (F.col("n_repaired") > 0, "REPAIRED"),
        ],
        "CLEAN",
    )
    cleaned_path = F.when(
        ~all_not_null("problem"), F.concat(F.lit(f"{cleaned_dir}/"), "path")
    )
    return (
        lines.groupBy("file_id", "file_name", "path")
        .agg(*alias_columns(**aggregations))
        .join(header_errors, "file_id", "left")
        .withColumns({"verdict": verdict, "cleaned_path": cleaned_path})
        .select(
            "file_id",
            "file_name",
            "verdict",
            "problem",
            *aggregations,
            "path",
            "cleaned_path",
        )
    )


def _build_failure_log(lines: DataFrame, header_errors: DataFrame) -> DataFrame:
    join_key = [*deliveries.LINE_KEY, "column_name"]
    repairs = deliveries.repair_amounts(lines).drop("raw_value")
    rejected_files = header_errors.withColumnRenamed("problem", "reason").withColumn(
        "line_no", F.lit(1)
    )
    return union_by_name(
        [
            deliveries.rejected_values(lines).join(repairs, join_key, "left"),
            rejected_files,
        ]
    )
