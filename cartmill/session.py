"""SparkSession helpers. Jobs use the caller's session; this module builds one for the CLI."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Concurrent writers let a task write accepted and rejected rows without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A refresh or a single streaming micro-batch overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}
_setting_locks: dict[str, threading.RLock] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` falls back to spark-submit's value or Spark's default."""
    config = dict(_SETTINGS)
    if master:
        config["spark.master"] = master
        if _is_in_process(master):
            config.update(_LOCAL_SETTINGS)
    config.update(settings or {})
    return SparkSession.builder.appName("cartmill").config(map=config).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return _is_in_process(spark.sparkContext.master)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    A per-setting lock serializes threads that override the same setting.
    """
    with ExitStack() as stack:
        for name, value in sorted(settings.items()):
            stack.enter_context(_setting_locks.setdefault(name, threading.RLock()))
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def _is_in_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")
