"""Bulk playlist mutations and lookups.

The command log is never replayed sequentially. A playlist's final state is derived from
its last delete, the first insert after that delete, and the appends after that insert.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.charts import count_plays
from playlytics.operators.frames import collect_ordered_list, union_all
from playlytics.operators.ordered import OrderedGroups
from playlytics.operators.skew import grid_join, salted_join, salted_joins
from playlytics.workspace import materialize

_CONTENT_COLUMNS = ("user_id", "playlist_name", "tracks", "created_at")
PLAYLIST_COLUMNS = ("playlist_id", *_CONTENT_COLUMNS)


def is_valid_mutation() -> Column:
    """Return whether a command is an insert, append or delete with all required fields."""
    is_complete = F.col("op").isin("insert", "delete") | (
        _is_op("append") & F.isnotnull("track_key")
    )
    return F.isnotnull("playlist_id") & F.isnotnull("op") & is_complete


def list_or_empty(name: str) -> Column:
    """Return an array column of track keys, replacing null with an empty array."""
    return F.coalesce(name, F.array().cast("array<string>"))


def apply_commands(playlists: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply deduplicated commands in ``command_id`` order and return the resulting playlists.

    Inserting an existing ID is rejected. Appending to or deleting a missing ID is a no-op.
    A deleted ID can be reinserted and retains none of its previous state.
    """
    mutations = commands.filter(is_valid_mutation())
    deletes = (
        mutations.filter(_is_op("delete"))
        .groupBy("playlist_id")
        .agg(F.max("command_id").alias("deleted_by"))
    )
    inserts = salted_join(
        _select_inserts(mutations).distinct(), deletes, "playlist_id", "left"
    )
    active_inserts = inserts.filter(_is_after_command("deleted_by")).drop("deleted_by")
    # Materialize because this is read twice and Spark 4.1 can miscount this union's partitions in a later join.
    base_playlists = materialize(
        _resolve_initial_playlists(delete_playlists(playlists, deletes), active_inserts)
    )
    appends = salted_join(
        distinct_appends(commands),
        base_playlists.select("playlist_id", "opened_by"),
        "playlist_id",
    )
    return append_tracks(
        base_playlists.drop("opened_by"), appends.filter(_is_after_command("opened_by"))
    )


def insert_playlists(playlists: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply the insert commands to ``playlists``, skipping IDs that already exist."""
    return _resolve_initial_playlists(
        playlists, _select_inserts(commands.filter(is_valid_mutation()))
    ).drop("opened_by")


def distinct_appends(commands: DataFrame) -> DataFrame:
    """Return deduplicated append commands with their ``command_id``, ``playlist_id`` and ``track_key``."""
    return (
        commands.filter(is_valid_mutation() & _is_op("append"))
        .select("command_id", "playlist_id", "track_key")
        .distinct()
    )


def append_tracks(playlists: DataFrame, appends: DataFrame) -> DataFrame:
    """Append the tracks from ``distinct_appends`` to their playlists in ``command_id`` order."""
    new_tracks = appends.groupBy("playlist_id").agg(
        collect_ordered_list("track_key", "command_id").alias("added")
    )
    updated_tracks = F.concat(list_or_empty("tracks"), list_or_empty("added"))
    return (
        playlists.join(new_tracks, "playlist_id", "left")
        .withColumn("tracks", updated_tracks)
        .drop("added")
    )


def delete_playlists(playlists: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove the playlists whose ``playlist_id`` appears in ``deletes``."""
    return playlists.join(
        deletes.select("playlist_id").distinct(), "playlist_id", "left_anti"
    )


def command_outcomes(playlists: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the outcome of each non-lookup command, with the track count after an insert or append."""
    mutations = commands.filter(~F.col("op").eqNullSafe("find"))
    length = F.size(list_or_empty("tracks")).alias("length")
    # Treat each existing playlist as an insert with a null command ID, which sorts before all commands.
    events = union_all(
        mutations.filter(is_valid_mutation())
        .select("command_id", "playlist_id", "op", length)
        .distinct(),
        playlists.select("playlist_id", F.lit("insert").alias("op"), length),
    )
    playlist_exists = F.col("last_change").eqNullSafe("insert")
    is_inserted = _is_op("insert") & ~playlist_exists
    is_appended = _is_op("append") & playlist_exists
    history = (
        OrderedGroups.of(events, ["playlist_id"], ["command_id"])
        .with_previous("last_change", F.when(~_is_op("append"), F.col("op")))
        .with_count_before("appends", _is_op("append"))
        .with_previous(
            "length_less_appends",
            F.when(is_inserted, F.col("length") - F.col("appends")),
        )
    )
    outcome = (
        F.when(is_inserted, "inserted")
        .when(is_appended, "appended")
        .when(_is_op("insert"), "duplicate")
        .when(playlist_exists, "deleted")
        .otherwise("missing")
    )
    track_count = F.when(is_inserted, F.col("length")).when(
        is_appended, F.col("length_less_appends") + F.col("appends") + 1
    )
    valid_outcomes = history.rows.filter(F.isnotnull("command_id")).select(
        "command_id",
        "playlist_id",
        outcome.alias("outcome"),
        track_count.alias("track_count"),
    )
    invalid_commands = (
        mutations.filter(~is_valid_mutation())
        .select("command_id", "playlist_id")
        .distinct()
    )
    return union_all(
        valid_outcomes, invalid_commands.withColumn("outcome", F.lit("invalid"))
    )


def select_playlists(
    playlists: DataFrame, user_id: str | None = None, playlist_id: str | None = None
) -> DataFrame:
    """Filter playlists by owner and ID, if given. The predicates are pushed down, so this suits point lookups."""
    for name, value in (("user_id", user_id), ("playlist_id", playlist_id)):
        if value is not None:
            playlists = playlists.filter(F.col(name) == value)
    return playlists


def find_playlists(playlists: DataFrame, commands: DataFrame) -> DataFrame:
    """Look up playlists for each find command, by ``playlist_id`` if present and otherwise by owner."""
    find_commands = commands.filter(_is_op("find"))
    by_id = (
        find_commands.filter(F.isnotnull("playlist_id"))
        .select("command_id", "playlist_id")
        .distinct()
    )
    by_owner = (
        find_commands.filter(F.isnull("playlist_id"))
        .select("command_id", "user_id")
        .distinct()
    )
    return union_all(
        salted_join(by_id, playlists, "playlist_id"),
        grid_join(by_owner, playlists, "user_id"),
    ).select("command_id", *PLAYLIST_COLUMNS)


def resolve_tracks(
    playlists: DataFrame, catalog: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return one row per playlist entry, enriched with catalog names and the owner's play count."""
    entries = playlists.select(
        "playlist_id", "user_id", F.posexplode("tracks").alias("index", "track_key")
    )
    join_keys = ["user_id", "track_key"]
    lookups = (count_plays(plays, *join_keys), join_keys), (
        catalog.withColumn("listed", F.lit(True)),
        "track_key",
    )
    return salted_joins(entries, *lookups, how="left").select(
        "playlist_id",
        (F.col("index") + 1).alias("ordinal"),
        "track_key",
        F.isnotnull("listed").alias("in_catalog"),
        "artist_name",
        "track_name",
        F.zeroifnull("plays").alias("owner_plays"),
    )


def extend_playlists(playlists: DataFrame, documents: DataFrame) -> DataFrame:
    """Append to each playlist its owner's top recommended track that it does not already contain."""
    recommendations = documents.select(
        "user_id", F.col("recommendations.track_key").alias("offered")
    )
    existing_tracks = list_or_empty("tracks")
    return (
        salted_join(playlists, recommendations, "user_id", "left")
        .withColumn("added_key", F.get(F.array_except("offered", existing_tracks), 0))
        .select(
            "playlist_id",
            "user_id",
            "playlist_name",
            F.concat(existing_tracks, F.array_compact(F.array("added_key"))).alias(
                "tracks"
            ),
            "created_at",
            F.size(existing_tracks).alias("length_before"),
            "added_key",
        )
    )


def _select_inserts(mutations: DataFrame) -> DataFrame:
    inserts = mutations.filter(_is_op("insert")).withColumnRenamed(
        "issued_at", "created_at"
    )
    return inserts.select("command_id", *PLAYLIST_COLUMNS)


def _resolve_initial_playlists(playlists: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return each ID's existing playlist, or else its earliest insert with that command ID as ``opened_by``."""
    first_inserts = inserts.groupBy("playlist_id").agg(
        F.min_by(F.struct(*_CONTENT_COLUMNS), "command_id").alias("content"),
        F.min("command_id").alias("opened_by"),
    )
    new_playlists = first_inserts.join(playlists, "playlist_id", "left_anti").select(
        "playlist_id", "content.*", "opened_by"
    )
    return union_all(playlists.select(*PLAYLIST_COLUMNS), new_playlists)


def _is_op(op: str) -> Column:
    return F.col("op") == op


def _is_after_command(other_id_col: str) -> Column:
    return F.isnull(other_id_col) | (F.col("command_id") > F.col(other_id_col))
