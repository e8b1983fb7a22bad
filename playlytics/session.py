"""SparkSession utilities. Library functions work with any session; the CLI builds its own."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_JOBS = 4
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets master and memory, and its config overrides the defaults."""
    conf = SparkConf().setAppName(app_name)
    for name, value in _DEFAULTS.items():
        conf.setIfMissing(name, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    sc = spark.sparkContext
    # With Spark's default, a local streaming query would commit 200 state stores per micro-batch.
    if sc.master.startswith("local") and not sc.getConf().contains(_PARTITIONS_SETTING):
        spark.conf.set(_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_broadcast(df: DataFrame) -> bool:
    """Return whether a join will broadcast the DataFrame, based on size or a hint below any Project/Filter nodes."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()
    ) or is_small(df)


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use otherwise idle cores, returning their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]
