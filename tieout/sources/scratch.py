"""Materialize intermediate results on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_step_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "running_step", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder that all executors can access."""
    return TemporaryFolder(spark, _get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates its lineage and gives Spark accurate size statistics. A later join broadcasts
    it only if it is small, and otherwise uses a shuffle join whose skewed partitions can be split.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    if exit_stack := _step_exit_stack.get():
        exit_stack.push(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``step(*args)``, then delete the intermediate results the step materialized.

    Without this cleanup, a loop would retain every iteration's tables until the application ends.
    """
    with ExitStack() as exit_stack:
        token = _step_exit_stack.set(exit_stack)
        try:
            result_df = step(*args)
        finally:
            _step_exit_stack.reset(token)
        return materialize(result_df)
