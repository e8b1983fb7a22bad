"""Co-occurrence and graph analysis of artists, tracks and their listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import KEY_SEPARATOR, normalize_name
from playlytics.operators.communities import find_communities
from playlytics.operators.cooccurrence import closest_items, overlapping_pairs
from playlytics.operators.graphs import page_rank, bipartite_random_walk
from playlytics.operators.plays import with_artist
from playlytics.operators.ranking import top_n
from playlytics.operators.sessions import count_artist_transitions
from playlytics.workspace import materialize, materialize_with


def find_similar_artists(
    plays: DataFrame, n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's ``n`` nearest neighbours by the cosine similarity of their listener sets."""
    user_artists = (
        with_artist(plays).select("user_id", "artist").distinct().toDF("group", "item")
    )
    # Sort by artist so that repeated names compress well in files and shuffles.
    nearest = closest_items(
        materialize(user_artists.sortWithinPartitions("item", "group")),
        n,
        min_shared,
        by_cosine=True,
    )
    return nearest.select("item", "rank", "other", "overlap", "cosine").toDF(
        "artist", "rank", "other_artist", "shared_listeners", "cosine"
    )


def find_playlist_track_pairs(
    playlists: DataFrame, min_cooccurrences: int = 3
) -> DataFrame:
    """Return the track pairs that co-occur in at least ``min_cooccurrences`` playlists, with confidence and lift."""
    playlist_tracks, metrics = materialize_with(
        playlists.select(
            "playlist_id", F.posexplode(F.array_distinct(F.array_compact("tracks")))
        ),
        filled=F.count_if(F.col("pos") == 0),
    )
    pairs = overlapping_pairs(
        playlist_tracks.drop("pos").toDF("group", "item"), min_cooccurrences
    )
    overlap = F.col("overlap")
    nonempty_count = metrics["filled"]
    return pairs.select(
        F.col("item").alias("key_a"),
        F.col("other").alias("key_b"),
        overlap.alias("together"),
        (overlap / F.col("size")).alias("confidence_ab"),
        (overlap / F.col("other_size")).alias("confidence_ba"),
        (
            overlap.cast("double")
            * nonempty_count
            / (F.col("size").cast("double") * F.col("other_size"))
        ).alias("lift"),
    )


def artist_flow_rank(
    plays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of artist transitions within sessions."""
    scores = page_rank(
        materialize(count_artist_transitions(plays)), iterations, damping
    )
    return scores.toDF("artist", "score", "moves_in", "moves_out")


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Detect communities in the artist transition graph, labelling each with the artist name that sorts first."""
    return find_communities(count_artist_transitions(plays)).toDF(
        "artist", "moves", "community"
    )


def artist_radio(
    ratings: DataFrame, artist: str, n: int = 100, iterations: int = 10
) -> DataFrame:
    """Return the top ``n`` tracks by other artists, scored by a track-listener random walk from the artist's tracks."""
    is_seed = F.col("source").startswith(
        F.concat(normalize_name(F.lit(artist)), F.lit(KEY_SEPARATOR))
    )
    edges = materialize(ratings.select("track_key", "user_id").toDF("source", "target"))
    candidates = bipartite_random_walk(edges, is_seed, iterations).filter(
        ~is_seed & (F.col("mass") > 0)
    )
    return top_n(
        candidates.toDF("track_key", "score"),
        [F.round("score", 12).desc(), "track_key"],
        n,
    )
