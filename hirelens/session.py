"""SparkSession builder and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "hirelens",
    "spark.ui.enabled": "false",
    # A refresh or a micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Join and stream settings are defaults: values from the cluster, spark-submit or the session take precedence.
JOIN_SETTINGS = {
    # Split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the 256 MB default would allow far too many per task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

STREAM_SETTINGS = {
    # Streaming state holds one row per application, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; `settings` override the module defaults."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_default_settings(spark, JOIN_SETTINGS | STREAM_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
