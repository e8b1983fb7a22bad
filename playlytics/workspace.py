"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlytics.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Temporary folders of each active ``scratch_scope``, innermost last.
_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "scopes", default=()
)
_materialized: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="playlytics-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that lasts until the enclosing ``scratch_scope`` or the application ends."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results created in a block or decorated job when it exits.

    DataFrames that depend on them must not be used afterwards.
    """
    folders: list[TemporaryFolder] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates lineage like a checkpoint. Parquet also provides accurate size statistics for
    join planning and allows column pruning downstream.
    """
    folder = _create_temp_folder(rows.sparkSession)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _materialized[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete results of ``materialize``, which must have no remaining dependents. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized.pop(df, None):
            folder.remove()


def promote_to_parent_scope(materialized_df: DataFrame) -> DataFrame:
    """Move a result of ``materialize`` out of the innermost ``scratch_scope`` and into its parent, if any."""
    *outer_scopes, current_scope = _scopes.get()
    current_scope.remove(_materialized[materialized_df])
    if outer_scopes:
        outer_scopes[-1].append(_materialized[materialized_df])
    return materialized_df


def materialize_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected during the next action on ``rows``.

    Make this the last step before the action. Spark counts each task of the final stage once,
    whereas an earlier stage is double-counted if it is retried after executor loss.
    """
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    return folder
