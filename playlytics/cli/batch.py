"""CLI commands for batch jobs.

Play files are text, or Parquet if the path ends in ``.parquet``. A serving table is a Parquet
directory or ``mongodb://host/database.collection``.
"""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import charts
from playlytics.operators.cohort import CohortRule
from playlytics.operators.messages import decode_messages
from playlytics.operators.playlists import select_playlists
from playlytics.operators.quality import build_quality_report
from playlytics.operators.ratings import MIN_LISTENERS, compute_implicit_ratings
from playlytics.operators.recommend import preview
from playlytics.operators.taste import ModelSettings
from playlytics.plans import archive as archive_jobs
from playlytics.plans import catalog as catalog_jobs
from playlytics.plans import (
    erasure,
    live_replay,
    preparation,
    publishing,
    recommendations,
    statistics,
)
from playlytics.plans import playlists as playlist_jobs
from playlytics.plans.export import export_serving_documents
from playlytics.plans.refresh import ServingStore, refresh_serving_tables
from playlytics.queries.directory import discover_queries
from playlytics.schemas import APPLICATION_NAMES, CUTOFF, PLAYLIST_COMMAND, WireNames
from playlytics.sources.models import load_model
from playlytics.sources.play_files import read_history, read_live_plays
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import (
    open_catalog,
    open_playlists,
    open_recommendations,
    open_table,
)
from playlytics.sources.topics import open_topic
from playlytics.streaming.lateness import compute_live_count_drift
from playlytics.streaming.live_counts import open_live_counts
from playlytics.streaming.windows import SlidingWindows


def prepare_cohort(
    spark: SparkSession,
    log: str,
    history: str,
    live: str,
    rule: CohortRule,
    cutoff: str = CUTOFF,
) -> None:
    """Select a cohort of active listeners from a raw log and write its history and live slice."""
    preparation.prepare_cohort_archives(spark, log, history, live, rule, cutoff)


def ingest_log(
    spark: SparkSession, log: str, plays: str, quarantine: str, cutoff: str = CUTOFF
) -> None:
    """Add keys to a full raw log, split it at the cutoff and quarantine malformed lines."""
    preparation.ingest_raw_log(spark, log, plays, quarantine, cutoff)


def load_archive(spark: SparkSession, history: str, archive: str) -> DataFrame:
    """Overwrite the text archive with a play history and report the output's line count and fingerprint."""
    archive_jobs.archive_history(read_history(spark, history), archive)
    return archive_jobs.verify_archive(spark, archive)


def verify_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Report the line count and fingerprint of play files for comparison with another copy."""
    return archive_jobs.verify_archive(spark, archive)


def inspect_archive(spark: SparkSession, files: str) -> DataFrame:
    """Show sample rows and per-column completeness for files with an unknown schema."""
    return archive_jobs.inspect_archive(spark, files)


def check_archive(spark: SparkSession, archive: str, cutoff: str = CUTOFF) -> DataFrame:
    """Count an archive's data quality issues by type."""
    return build_quality_report(read_history(spark, archive, ordered=False), cutoff)


def merge_live(spark: SparkSession, history: str, live: str, table: str) -> None:
    """Merge a live slice into the deduplicated archive table."""
    merged_table = archive_jobs.open_merged_archive(spark, table)
    archive_jobs.merge_live_into_history(
        read_history(spark, history), read_live_plays(spark, live), merged_table
    )


def build_catalog(
    spark: SparkSession,
    history: str,
    table: str,
    live: str | None = None,
    export: str | None = None,
    wire_names: WireNames = None,
) -> None:
    """Rebuild the track catalog from play files and optionally export it as JSON."""
    catalog_jobs.build_catalog(
        spark, history, live, open_catalog(spark, table, wire_names), export, wire_names
    )


def import_catalog(
    spark: SparkSession,
    export: str,
    table: str,
    array: bool = False,
    wire_names: WireNames = None,
) -> None:
    """Overwrite the catalog from a JSON Lines export or, with ``--array``, a single-line or multiline JSON array."""
    catalog_jobs.import_catalog(
        spark, export, open_catalog(spark, table, wire_names), wire_names, array=array
    )


def merge_catalog(
    spark: SparkSession,
    catalog: str,
    live: str,
    table: str,
    wire_names: WireNames = None,
) -> None:
    """Merge new tracks from a live slice into a copy of the catalog and backfill missing names."""
    catalog_df = open_catalog(spark, catalog, wire_names).read()
    merged_table = catalog_jobs.open_merged_catalog(spark, table)
    catalog_jobs.merge_catalog_additions(
        catalog_df, read_live_plays(spark, live), merged_table
    )


def history_stats(
    spark: SparkSession,
    archive: str,
    table: str,
    top: int = 10,
    wire_names: WireNames = None,
) -> None:
    """Overwrite the statistics table with top artists, top tracks and plays per hour."""
    statistics.history_stats(
        spark, archive, open_table(spark, table, wire_names), top, wire_names
    )


def top_listeners(
    spark: SparkSession, archive: str, artist: str, top: int = 5
) -> DataFrame:
    """List an artist's top listeners to check whether one account dominates the play count."""
    return statistics.artist_top_listeners(spark, archive, artist, top)


def artist_totals(
    spark: SparkSession, history: str, live: str, table: str
) -> DataFrame:
    """Add a live slice to the stored artist totals and show the rank changes."""
    totals = statistics.ArtistTotals(spark, table)
    totals.seed(read_history(spark, history, ordered=False))
    totals.add(read_live_plays(spark, live))
    return charts.artist_standings(totals.read())


def word_count(spark: SparkSession, texts: str, table: str) -> None:
    """Count the words in a directory of text files."""
    statistics.word_count(spark, texts, open_table(spark, table))


def recommend(
    spark: SparkSession,
    archive: str,
    table: str,
    settings: ModelSettings,
    top: int = 10,
    min_listeners: int = MIN_LISTENERS,
    wire_names: WireNames = None,
) -> None:
    """Train the recommendation model on the archive and store each listener's top unplayed tracks."""
    target = open_recommendations(spark, table, wire_names)
    recommendations.recommend_tracks(
        spark, archive, target, settings, top, min_listeners
    )


def recommend_popular(
    spark: SparkSession,
    archive: str,
    table: str,
    top: int = 10,
    wire_names: WireNames = None,
) -> None:
    """Store the most popular tracks each listener has not played, as a fallback that needs no model."""
    target = open_recommendations(spark, table, wire_names)
    recommendations.store_popular_tracks(read_history(spark, archive), target, top)


def preview_recommendations(
    spark: SparkSession,
    archive: str,
    table: str,
    user: str | None = None,
    wire_names: WireNames = None,
) -> DataFrame:
    """Show one listener's top tracks alongside their stored recommendations."""
    ratings = compute_implicit_ratings(read_history(spark, archive, ordered=False))
    return preview(open_recommendations(spark, table, wire_names).read(), ratings, user)


def train(
    spark: SparkSession,
    archive: str,
    model: str,
    settings: ModelSettings,
    min_listeners: int = MIN_LISTENERS,
) -> None:
    """Train the recommendation model and save its latent factors for downstream jobs."""
    recommendations.train_taste_model(
        read_history(spark, archive, ordered=False), model, settings, min_listeners
    )


def recommend_newcomers(
    spark: SparkSession, model: str, live: str, factors: str, top: int = 10
) -> DataFrame:
    """Recommend tracks to cold-start listeners in a live slice using a saved model, without retraining."""
    plays = read_live_plays(spark, live)
    target = open_table(spark, factors)
    return recommendations.recommend_for_newcomers(
        load_model(spark, model), plays, target, top
    )


def evaluate(
    spark: SparkSession,
    archive: str,
    live: str,
    lists: str,
    settings: ModelSettings,
    top: int = 10,
) -> DataFrame:
    """Evaluate the model and a popularity baseline on held-out plays after the cutoff."""
    history = read_history(spark, archive, ordered=False)
    holdout = read_live_plays(spark, live)
    return recommendations.evaluate_recommender(
        history, holdout, open_table(spark, lists), settings, top
    )


def apply_playlist_commands(
    spark: SparkSession,
    playlists: str,
    commands: str,
    table: str,
    wire_names: WireNames = None,
) -> None:
    """Apply a Parquet change log of inserts, appends and deletes to the playlists and write the result."""
    source, target = (
        open_playlists(spark, uri, wire_names) for uri in (playlists, table)
    )
    playlist_jobs.apply_playlist_commands(
        source, spark.read.schema(PLAYLIST_COMMAND).parquet(commands), target
    )


def find_playlists(
    spark: SparkSession,
    table: str,
    user: str | None = None,
    playlist: str | None = None,
    wire_names: WireNames = None,
) -> DataFrame:
    """Look up playlists by owner or id."""
    return select_playlists(
        open_playlists(spark, table, wire_names).read(), user, playlist
    )


def extend_playlists(
    spark: SparkSession,
    playlists: str,
    recommended: str,
    table: str,
    wire_names: WireNames = None,
) -> None:
    """Append one track from the owner's stored recommendations to each playlist and write the result."""
    source, target = (
        open_playlists(spark, uri, wire_names) for uri in (playlists, table)
    )
    playlist_jobs.extend_playlists(
        source, open_recommendations(spark, recommended, wire_names), target
    )


def publish(
    spark: SparkSession,
    live: str,
    topic: str,
    limit: int | None = None,
    wire_names: WireNames = None,
) -> None:
    """Publish a live slice to a directory or ``kafka://host:port/topic``, one JSON message per play."""
    publishing.publish_live_plays(
        spark, live, open_topic(spark, topic), limit, wire_names
    )


def replay(
    spark: SparkSession,
    live: str,
    topic: str,
    table: str,
    checkpoint: str,
    pace: live_replay.ReplaySettings,
    wire_names: WireNames = None,
) -> None:
    """Publish a live slice while the live counts query runs, and stop once every message is counted.

    With ``--start``, the send timestamp begins at that time and advances one second every ``--rate``
    messages. Otherwise, messages are stamped with wall-clock time.
    """
    target = open_live_counts(spark, table, wire_names)
    live_replay.replay_live_slice(
        spark, live, open_topic(spark, topic), target, checkpoint, pace, wire_names
    )


def check_live_counts(
    spark: SparkSession,
    topic: str,
    table: str,
    windows: SlidingWindows,
    wire_names: WireNames = None,
) -> DataFrame:
    """Reconcile the stored live counts against a batch recount of the topic and report drift per window."""
    messages = decode_messages(open_topic(spark, topic).read(), wire_names)
    return compute_live_count_drift(
        open_live_counts(spark, table, wire_names).read(), messages, windows
    )


def refresh(
    spark: SparkSession,
    snapshot: str,
    folder: str,
    store: str | None = None,
    wire_names: WireNames = None,
) -> DataFrame:
    """Rebuild the archive and all five serving tables from a snapshot and report their row counts."""
    return refresh_serving_tables(
        Snapshot(spark, snapshot), ServingStore(spark, folder, store, wire_names)
    )


def count_tables(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    wire_names: WireNames = None,
) -> DataFrame:
    """Report row counts for the archive and the five serving tables written by a refresh."""
    return ServingStore(spark, folder, store, wire_names).counts()


def export_documents(
    spark: SparkSession,
    folder: str,
    export: str,
    store: str | None = None,
    wire_names: WireNames = None,
    export_names: WireNames = None,
) -> DataFrame:
    """Export the five refreshed serving tables as JSON documents and count those that can be read back.

    ``--wire-names`` sets the field names in the store. ``--export-names`` overrides the default
    application field names.
    """
    field_names = APPLICATION_NAMES if export_names is None else export_names
    documents = export_serving_documents(
        ServingStore(spark, folder, store, wire_names), export, field_names
    )
    return documents.groupBy("table_name").count()


def erase_listeners(
    spark: SparkSession,
    snapshot: str,
    target: str,
    user_ids: list[str],
    wire_names: WireNames = None,
) -> DataFrame:
    """Copy a snapshot's logs, history, messages and playlists, excluding the given users' rows."""
    return erasure.erase_listeners(
        Snapshot(spark, snapshot), Snapshot(spark, target), user_ids, wire_names
    )


def query(spark: SparkSession, name: str, snapshot: str) -> DataFrame:
    """Run a named query against a snapshot."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, snapshot)


COMMANDS = (
    prepare_cohort,
    ingest_log,
    load_archive,
    verify_archive,
    inspect_archive,
    check_archive,
    merge_live,
    build_catalog,
    import_catalog,
    merge_catalog,
    history_stats,
    top_listeners,
    artist_totals,
    word_count,
    recommend,
    recommend_popular,
    preview_recommendations,
    train,
    recommend_newcomers,
    evaluate,
    apply_playlist_commands,
    find_playlists,
    extend_playlists,
    publish,
    replay,
    check_live_counts,
    refresh,
    count_tables,
    export_documents,
    erase_listeners,
    query,
)
