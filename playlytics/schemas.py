"""Schemas for the service's input data."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import StringType, StructField, StructType

# Maps column names to the field names that external systems use in messages and documents.
WireNames = Mapping[str, str] | None

# The values of `kind` in the statistics table.
STATISTIC_KINDS = ("top_artists", "top_tracks", "plays_per_hour")

# Field names and statistic kinds expected by the applications that consume exported documents.
APPLICATION_NAMES = {
    "track_key": "cle_musique",
    "artist_name": "nom_artiste",
    "track_name": "nom_musique",
    "playlist_name": "nom",
    "tracks": "musiques",
    "created_at": "date_creation",
    "kind": "type",
    "rank": "rang",
    "hour": "heure",
    "plays": "nb_ecoutes",
    "window_start": "fenetre_debut",
    "window_end": "fenetre_fin",
    "computed_at": "date_calcul",
    "recommendations": "recommandations",
    "top_artists": "top_artistes",
    "top_tracks": "top_musiques",
    "plays_per_hour": "ecoutes_par_heure",
}


def resolve_wire_names(names: Iterable[str], wire_names: WireNames) -> dict[str, str]:
    """Map each name to its wire-format name, defaulting to the name itself."""
    return {name: (wire_names or {}).get(name, name) for name in names}


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def string_columns(*names: str) -> str:
    """Build a DDL fragment of nullable string columns, for use in a larger schema."""
    return ", ".join(f"{name} string" for name in names)


# Plays before this date are history; plays on or after it are the live slice.
CUTOFF = "2009-05-01"

# One line of a raw listening log.
RAW_PLAY = string_schema(
    "user_id", "played_at", "artist_id", "artist_name", "track_id", "track_name"
)

# One line of the archive or of the live slice.
KEYED_PLAY = string_schema(*RAW_PLAY.names, "track_key")
PLAY_COLUMNS = string_columns(*KEYED_PLAY.names)

# The JSON payload of a play message.
PLAY_MESSAGE = string_schema(
    "user_id", "played_at", "sent_at", "artist_name", "track_name", "track_key"
)

CATALOG = string_columns("track_key", "artist_name", "track_name")

# `line_no` and `seq` define line order. They are unique and may have gaps.
NUMBERED_LINE = "line_no bigint, line string"
HISTORY = f"seq bigint, {PLAY_COLUMNS}"

TOPIC_RECORD = (
    "message_id bigint, arrived_at timestamp, msg_key binary, msg_value binary"
)

PLAYLIST = "playlist_id string, user_id string, playlist_name string, tracks array<string>, created_at timestamp"

PLAYLIST_COMMAND = (
    "command_id bigint, op string, playlist_id string, user_id string, playlist_name string, "
    "tracks array<string>, track_key string, issued_at timestamp"
)
