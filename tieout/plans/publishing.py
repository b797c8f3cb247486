"""Publish a job's output datasets and compute control totals for them."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, union_by_name
from tieout.sources import files
from tieout.sources.store import Overwrite, Store


def publish(
    output_store: Store, datasets: Mapping[str, DataFrame], file_format: str
) -> None:
    """Atomically overwrite the named datasets as Parquet or CSV.

    Sorted datasets are written in parallel. To preserve their order, read the part files in
    filename order.
    """
    output_store.commit(
        {name: Overwrite(df, file_format) for name, df in datasets.items()}
    )


class _SingleCommitStore(Store):
    """A store that is committed only once, so each folder can be named after its dataset."""

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def publish_in_place(
    spark: SparkSession,
    folder: str,
    datasets: Mapping[str, DataFrame],
    file_format: str,
) -> Store:
    """Publish each dataset as the sole contents of ``folder/<name>`` for external consumers.

    The datasets are staged under ``folder.drafts``. The previous version is then archived under
    ``folder.earlier`` and the staged version is renamed to ``folder``. An interrupted run leaves
    the previous version, the new version or, between the two renames, neither. It never leaves
    mixed or partial output.
    """
    folder = files.qualify_path(spark, folder)
    version_id = uuid4().hex
    if files.list_names(spark, folder) and not Store(spark, folder).names:
        raise ValueError(f"{folder} holds something other than a report")
    publish(
        _SingleCommitStore(spark, f"{folder}.drafts/{version_id}"),
        datasets,
        file_format,
    )
    if files.exists(spark, folder):
        archive_number = (
            int(
                files.find_last_matching_name(spark, f"{folder}.earlier", "[0-9]*") or 0
            )
            + 1
        )
        files.rename(spark, folder, f"{folder}.earlier/{archive_number:06d}")
    files.rename(spark, f"{folder}.drafts/{version_id}", folder)
    return Store(spark, folder)


def compute_label_totals(
    output_store: Store,
    column_specs: Mapping[str, tuple[Column | str | None, str]],
    scale: int,
) -> DataFrame:
    """Compute control totals (row count and column sum) per label for published datasets.

    ``column_specs`` maps each dataset name to its optional label column and the column to sum.
    """

    def aggregate_dataset(
        dataset: str, label: Column | str | None, sum_column: str
    ) -> DataFrame:
        label_col = (
            F.col(label) if isinstance(label, str) else F.lit(label).cast("string")
        )
        return (
            output_store.read(dataset)
            .groupBy(*alias_columns(dataset=F.lit(dataset), label=label_col))
            .agg(
                *alias_columns(
                    n_rows=F.count("*"),
                    total=F.sum(sum_column).cast(f"decimal(28,{scale})"),
                )
            )
        )

    return union_by_name(
        aggregate_dataset(dataset, *spec) for dataset, spec in column_specs.items()
    )
