"""Recommended Spark configuration. The library also works with an existing SparkSession."""

from pyspark.sql import SparkSession

# The streams never drop late data, so state grows without bound and must be kept off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on security or account rely on adaptive query execution to split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
    # Jobs run many short queries, so minimize codegen overhead and reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tieout") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. The caller sets master, memory and parallelism."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
