"""Refresh a serving store by running all batch and streaming jobs once."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators.messages import decode_messages
from playlytics.operators.quality import count_table_rows
from playlytics.plans.archive import archive_history
from playlytics.plans.catalog import build_catalog
from playlytics.plans.playlists import apply_playlist_commands
from playlytics.plans.recommendations import recommend_tracks
from playlytics.plans.statistics import history_stats
from playlytics.schemas import WireNames
from playlytics.session import run_concurrently
from playlytics.sources.play_files import Files, read_lines
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import (
    open_catalog,
    open_playlists,
    open_recommendations,
    open_table,
    table_address,
)
from playlytics.streaming.live_counts import open_live_counts, start_live_counts
from playlytics.streaming.runner import Schedule


class ServingStore:
    """The archive and the five tables that the service reads.

    The archive, catalog export and streaming checkpoint are stored in ``folder``. The tables are
    stored there too unless ``tables`` specifies another directory or a MongoDB database.
    ``wire_names`` applies to messages, documents and the export.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: str | None = None,
        wire_names: WireNames = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.archive = f"{folder}/archive"
        self.wire_names = wire_names
        tables = tables or folder
        self.catalog = open_catalog(spark, table_address(tables, "catalog"), wire_names)
        self.playlists = open_playlists(
            spark, table_address(tables, "playlists"), wire_names
        )
        self.history_stats = open_table(
            spark, table_address(tables, "history_stats"), wire_names
        )
        self.recommendations = open_recommendations(
            spark, table_address(tables, "recommendations"), wire_names
        )
        self.live_counts = open_live_counts(
            spark, table_address(tables, "live_counts"), wire_names
        )

    def counts(self) -> DataFrame:
        """Return the stored row counts of the archive and each table."""
        return count_table_rows(
            {
                "archive": read_lines(self.spark, self.archive, ordered=False),
                "catalog": self.catalog.read(),
                "playlists": self.playlists.read(),
                "history_stats": self.history_stats.read(),
                "recommendations": self.recommendations.read(),
                "live_counts": self.live_counts.read(),
            }
        )


def refresh_serving_tables(snapshot: Snapshot, store: ServingStore) -> DataFrame:
    """Rebuild the archive and the five serving tables, and return their stored row counts.

    Batch jobs overwrite their tables and the stream resumes from its checkpoint, so the refresh is
    safe to rerun after an interruption at any point. The archive's text files are gzipped because
    they would otherwise dominate the size of the store.
    """
    archive_history(snapshot.history(), store.archive, compression="gzip")
    build_serving_tables(snapshot, store.archive, snapshot.path("live_lines"), store)
    return store.counts()


def build_serving_tables(
    snapshot: Snapshot, archive: Files, live: Files, store: ServingStore
) -> None:
    """Populate the five serving tables from the play files and the snapshot's messages, playlists and commands."""
    spark = snapshot.spark
    export_path = f"{store.folder}/catalog_export"
    messages = decode_messages(snapshot.stream("play_messages"), store.wire_names)
    source_playlists = open_playlists(spark, snapshot.path("playlists"))
    schedule = Schedule.once(f"{store.folder}/checkpoints/live_counts")

    run_concurrently(
        lambda: recommend_tracks(spark, archive, store.recommendations),
        lambda: start_live_counts(
            messages, store.live_counts, schedule
        ).awaitTermination(),
        lambda: build_catalog(
            spark, archive, live, store.catalog, export_path, store.wire_names
        ),
        lambda: history_stats(
            spark, archive, store.history_stats, wire_names=store.wire_names
        ),
        lambda: apply_playlist_commands(
            source_playlists, snapshot.table("playlist_commands"), store.playlists
        ),
    )
