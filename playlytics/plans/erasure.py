"""Batch job that erases closed or shared accounts from every table containing user ids."""

from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics import filesystem
from playlytics.operators.erasure import mark_lines, mark_messages, mark_rows
from playlytics.operators.frames import total
from playlytics.operators.quality import checksum
from playlytics.schemas import WireNames
from playlytics.session import run_concurrently
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import ParquetTable
from playlytics.workspace import observe_metrics

_RECEIPT_SCHEMA = "table_name string, rows_removed bigint, rows_kept bigint, kept_id_sum decimal(38,0)"


def erase_listeners(
    source: Snapshot,
    target: Snapshot,
    user_ids: Iterable[str | None],
    wire_names: WireNames = None,
) -> DataFrame:
    """Copy the logs, history, messages, playlists and commands to ``target``, dropping the rows of ``user_ids``.

    All other rows are copied unchanged, with every column. Each table takes one scan without a shuffle,
    and is read back to verify that it contains exactly the retained rows. The audit report has one row
    per table: ``rows_removed``, ``rows_kept`` and ``kept_id_sum``, the sum of the retained row ids.

    The source is not modified and the target tables are overwritten, so the job is safe to interrupt or rerun.
    An empty id is rejected because it would match every malformed line.
    """
    unique_ids = sorted({user_id for user_id in user_ids if user_id is not None})
    if isinstance(user_ids, str) or "" in unique_ids:
        raise ValueError(
            "Give the accounts to erase as a list of ids that are not empty"
        )
    tables = {
        "raw_log": (mark_lines, "line_no"),
        "play_history": (mark_rows, "seq"),
        "live_lines": (mark_lines, "line_no"),
        "play_messages": (partial(mark_messages, wire_names=wire_names), "message_id"),
        "playlists": (mark_rows, None),
        "playlist_commands": (mark_rows, "command_id"),
    }
    _validate_no_overlap(source, target, list(tables))
    jobs = [
        partial(
            _erase_table,
            source,
            target,
            name,
            partial(mark, user_ids=unique_ids),
            id_col,
        )
        for name, (mark, id_col) in tables.items()
    ]
    return source.spark.createDataFrame(run_concurrently(*jobs), _RECEIPT_SCHEMA)


def _erase_table(
    source: Snapshot,
    target: Snapshot,
    name: str,
    mark: Callable[[DataFrame], DataFrame],
    number: str | None,
) -> tuple[str, int, int, Decimal | None]:
    source_table, target_table = (
        ParquetTable(snapshot.spark, snapshot.path(name))
        for snapshot in (source, target)
    )
    marked, observation = observe_metrics(
        mark(source_table.read()), **_erasure_metrics()
    )
    target_table.replace(marked.filter(~F.col("erased")).select("row.*"))

    id_sum = (
        total(F.col("row")[number].cast("decimal(38,0)")) if number else F.lit(None)
    )
    unerased_count, kept_count, digest, kept_id_sum = (
        mark(target_table.read()).agg(*_erasure_metrics().values(), id_sum).first()
    )
    if unerased_count or (kept_count, digest) != (
        observation.get["kept"],
        observation.get["digest"],
    ):
        raise RuntimeError(
            f"{target_table.path} does not hold exactly the rows of {name} that were to be kept"
        )
    return name, observation.get["erased"], kept_count, kept_id_sum


def _erasure_metrics() -> dict[str, Column]:
    erased = F.col("erased")
    return {
        "erased": F.count_if(erased),
        "kept": F.count_if(~erased),
        "digest": checksum("row", where=~erased),
    }


def _validate_no_overlap(
    source: Snapshot, target: Snapshot, table_names: list[str]
) -> None:
    """Raise ``ValueError`` if any target table path equals, contains or is nested under a source table path."""
    source_paths, target_paths = (
        [
            f"{filesystem.qualify_path(snapshot.spark, snapshot.path(name))}/"
            for name in table_names
        ]
        for snapshot in (source, target)
    )
    if any(
        src.startswith(dst) or dst.startswith(src)
        for src in source_paths
        for dst in target_paths
    ):
        raise ValueError(
            "The remaining rows must go to another folder than the one they come from"
        )
