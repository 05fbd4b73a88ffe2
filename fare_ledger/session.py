"""Spark session configuration and job submission helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only tune performance and memory usage; they do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Let sessions share a class loader so they can reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Base broadcast join decisions on a table's in-memory size rather than its size on disk.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Streaming state retains every key seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; spark-submit or ``conf_overrides`` sets the master and resources."""
    config = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then return results or raise."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
