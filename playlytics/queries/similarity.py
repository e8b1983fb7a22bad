"""Track and artist similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import sessions, similarity
from playlytics.operators.ratings import compute_implicit_ratings
from playlytics.queries import sql_terms as terms
from playlytics.queries.charts import DEFAULT_ARTIST
from playlytics.sources.snapshot import Snapshot


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track, for use in autoplay."""
    return sessions.next_track_transitions(Snapshot(spark, data_dir).history())


NEXT_TRACK_TRANSITIONS_SQL = f"""
SELECT source AS track_key, row_number() OVER (PARTITION BY source ORDER BY weight DESC, target)::INT AS rank,
       target AS next_key, weight AS transitions, weight / sum(weight) OVER (PARTITION BY source) AS probability
FROM {terms.moves('track_key')} QUALIFY rank <= 5
"""


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 similar artists per artist, by cosine similarity of their listener sets."""
    return similarity.find_similar_artists(Snapshot(spark, data_dir).history())


SIMILAR_ARTISTS_SQL = f"""
WITH audience AS (SELECT *, count(*) OVER (PARTITION BY artist) AS size FROM {terms.ARTIST_LISTENERS})
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY round(cosine, 9) DESC, other_artist)::INT AS rank,
       other_artist, shared_listeners, cosine
FROM (SELECT a.artist, b.artist AS other_artist, count(*) AS shared_listeners,
             count(*) / sqrt(a.size * b.size) AS cosine
      FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.artist <> b.artist
      GROUP BY a.artist, b.artist, a.size, b.size HAVING count(*) >= 2)
QUALIFY rank <= 10
"""


def playlist_track_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track pairs that co-occur in playlists, with confidence and lift."""
    return similarity.find_playlist_track_pairs(
        Snapshot(spark, data_dir).table("playlists")
    )


PLAYLIST_TRACK_PAIRS_SQL = """
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY key) AS size
                 FROM (SELECT DISTINCT playlist_id, unnest(tracks) AS key FROM playlists) WHERE key IS NOT NULL)
SELECT a.key AS key_a, b.key AS key_b, count(*) AS together,
       together / a.size AS confidence_ab, together / b.size AS confidence_ba,
       together * (SELECT count(DISTINCT playlist_id) FROM entries) / (a.size * b.size) AS lift
FROM entries AS a JOIN entries AS b ON a.playlist_id = b.playlist_id AND a.key < b.key
GROUP BY a.key, b.key, a.size, b.size HAVING together >= 3
"""


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of artist transitions within sessions."""
    return similarity.artist_flow_rank(Snapshot(spark, data_dir).history())


ARTIST_FLOW_RANK_SQL = f"""
WITH RECURSIVE
    moves AS (SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share
              FROM {terms.moves(f"nullif({terms.ARTIST}, '')")}),
    artists AS (
        SELECT artist, sum(arriving)::BIGINT AS moves_in, sum(leaving)::BIGINT AS moves_out, count(*) OVER () AS n
        FROM (SELECT target AS artist, weight AS arriving, 0 AS leaving FROM moves
              UNION ALL SELECT source, 0, weight FROM moves) GROUP BY 1),
    scores AS (
        SELECT 0 AS step, artist, 1 / n AS score FROM artists
        UNION ALL
        SELECT (SELECT max(step) + 1 FROM scores), artist,
               0.15 / n + 0.85 * coalesce(received, 0)
               + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN moves ON artist = source) / n
        FROM artists
        LEFT JOIN (SELECT target AS artist, sum(score * share) AS received
                   FROM scores JOIN moves ON artist = source GROUP BY 1) USING (artist)
        WHERE (SELECT max(step) FROM scores) < 20)
SELECT artist, score, moves_in, moves_out FROM scores JOIN artists USING (artist) WHERE step = 20
"""


def artist_radio(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Recommend 100 tracks for a seed artist using a random walk with restart on the user-track graph."""
    return similarity.artist_radio(
        compute_implicit_ratings(Snapshot(spark, data_dir).history()), artist
    )


ARTIST_RADIO_SQL = f"""
WITH RECURSIVE
    rated AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS tracks FROM {terms.RATED_PAIRS}),
    tracks AS (SELECT *, is_start::INT / nullif(count(*) FILTER (is_start) OVER (), 0) AS initial
               FROM (SELECT DISTINCT track_key, starts_with(track_key, lower('{DEFAULT_ARTIST}||')) AS is_start
                     FROM rated)),
    walk AS (
        SELECT 0 AS step, track_key, initial AS score FROM tracks
        UNION ALL
        SELECT step + 1, track_key, 0.85 * sum(held / rated.tracks) + 0.15 * initial
        FROM (SELECT step, user_id, sum(score / listeners) AS held
              FROM walk JOIN rated USING (track_key) WHERE step < 10 GROUP BY 1, 2)
        JOIN rated USING (user_id) JOIN tracks USING (track_key) GROUP BY step, track_key, initial)
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, track_key)::INT AS rank, track_key, score
FROM walk JOIN tracks USING (track_key) WHERE step = 10 AND score > 0 AND NOT is_start QUALIFY rank <= 100
"""


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the artist transition graph."""
    return similarity.detect_artist_communities(Snapshot(spark, data_dir).history())
