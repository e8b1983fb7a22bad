"""Batch jobs that build, import and update the catalogue table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics import filesystem
from playlytics.operators import catalog
from playlytics.operators.frames import total
from playlytics.operators.lines import split_plays
from playlytics.plans.reports import log_report
from playlytics.schemas import CATALOG, WireNames
from playlytics.session import run_concurrently
from playlytics.sources.batched import KeyedTable
from playlytics.sources.catalog_files import (
    get_valid_entries,
    export_catalog,
    parse_documents,
    read_document_arrays,
)
from playlytics.sources.play_files import Files, read_history_checked, read_lines
from playlytics.sources.tables import Table
from playlytics.workspace import materialize, materialize_with, scratch_scope

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceReport:
    """Ingestion metrics for one catalogue source."""

    source: str
    lines_read: int
    lines_skipped: int
    catalog_size: int


@dataclass(frozen=True)
class ImportReport:
    """Import counts. A document is rejected if it is malformed or its id is missing, invalid or a duplicate."""

    imported: int
    rejected: int


@scratch_scope()
def build_catalog(
    spark: SparkSession,
    history_path: Files,
    live_path: Files | None,
    table: Table,
    export_path: str | None = None,
    wire_names: WireNames = None,
) -> list[SourceReport]:
    """Overwrite the catalogue table, and optionally its JSON export, with the tracks from the history and live files.

    The history must exist. Without a live slice the catalogue is built from the history alone.
    """
    if not filesystem.exists(spark, str(history_path)):
        raise FileNotFoundError(f"No history at {history_path}")
    live = None
    if live_path and filesystem.exists(spark, str(live_path)):
        live = split_plays(read_lines(spark, live_path))
    elif live_path:
        _log.warning(
            "No live slice at %s; building the catalogue from the history alone",
            live_path,
        )

    spellings = materialize(
        catalog.source_spellings(read_history_checked(spark, history_path), live)
    )
    entries = materialize(catalog.build_catalog(spellings))
    write_jobs = [partial(table.replace, entries)]
    if export_path:
        write_jobs.append(partial(export_catalog, entries, export_path, wire_names))
    audit_rows, *_ = run_concurrently(
        catalog.catalog_audit(spellings).collect, *write_jobs
    )
    return log_report([SourceReport(*row) for row in audit_rows])


@scratch_scope()
def import_catalog(
    spark: SparkSession,
    export_path: Files,
    table: Table,
    wire_names: WireNames = None,
    *,
    array: bool = False,
) -> ImportReport:
    """Overwrite the catalogue table from an export, deduplicating by id and keeping the first document.

    The export has one document per line or, with ``array``, one JSON array per file in any formatting.
    """
    documents, metrics = materialize_with(
        (
            read_document_arrays(spark, str(export_path), wire_names)
            if array
            else parse_documents(read_lines(spark, export_path), wire_names)
        ),
        read=total("documents"),
        imported=F.count("track_key"),
    )
    table.replace(get_valid_entries(documents))
    return log_report(
        ImportReport(metrics["imported"], metrics["read"] - metrics["imported"])
    )


def open_merged_catalog(spark: SparkSession, path: str) -> KeyedTable:
    """Open the merged catalogue, whose ``status`` column marks each entry as ``kept``, ``added`` or ``repaired``."""
    return KeyedTable(spark, path, f"{CATALOG}, status string", ["track_key"])


def merge_catalog_additions(
    entries: DataFrame, plays: DataFrame, table: KeyedTable
) -> None:
    """Upsert the tracks that new plays add or repair. ``entries`` is read only to seed a new table."""
    table.seed(entries.withColumn("status", F.lit("kept")))
    table.upsert(catalog.catalog_changes(table.read(), plays))
