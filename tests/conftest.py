"""Fixtures shared by all tests."""

import os
from functools import partial
from uuid import uuid4

import pytest

from tests.support import JobMetrics, build_table
from tieout.scaling.groups import ROWS_PER_TASK_SETTING
from tieout.session import session_builder
from tieout.sources.scratch import CHECKPOINT_DIR_SETTING
from tieout.sources.store import Store

# Tests run thousands of tiny jobs, for which the C2 JIT compiler costs more time than it saves.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tieout-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(CHECKPOINT_DIR_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory that contains the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def make(spark):
    """``make(table, "some columns", *rows)`` builds a table with unlisted columns set to null."""
    return partial(build_table, spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """``configure(name, value)`` overrides a Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def cost_of(spark):
    """``cost_of(action)`` runs an action and returns its executed stage and input row counts."""
    sc = spark.sparkContext

    def measure(action):
        group_id = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        stages = filter(None, map(tracker.getStageInfo, stage_ids))
        executed = [
            status_store.lastStageAttempt(stage.stageId)
            for stage in stages
            if stage.numCompletedTasks
        ]
        return JobMetrics(
            len(executed), sum(stage.inputRecords() for stage in executed)
        )

    return measure


@pytest.fixture
def tiny_tasks(configure):
    """Lower the rows-per-task limit to six so that larger groups exercise the hot-key plans."""
    configure(ROWS_PER_TASK_SETTING, 6)


@pytest.fixture(params=["plain", "hot keys"])
def either_plan(request):
    """Run a test twice: once with the default plans and once with the hot-key plans."""
    if request.param == "hot keys":
        request.getfixturevalue("tiny_tasks")
