"""Tests for materializing intermediate results and managing scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playlytics.session import run_concurrently
from playlytics.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with,
    scratch_folder,
    scratch_scope,
    shared_folder,
)


def local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        local_path(uri).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for uri in files
    )


def test_materialize_with_returns_dataframe_and_metrics(spark):
    materialized_df, metrics = materialize_with(spark.range(5), total=F.sum("id"))
    assert (materialized_df.count(), metrics) == (5, {"total": 10})


def test_task_retry_does_not_duplicate_rows_or_inflate_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, metrics = materialize_with(flaky_df, count=F.count("*"))
    assert (materialized_df.count(), metrics) == (100, {"count": 100})


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_concurrently(lambda: scratch_folder(spark)),
        ]
        assert all(local_path(folder).exists() for folder in scoped_dirs)
    assert [local_path(folder).exists() for folder in (unscoped_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
