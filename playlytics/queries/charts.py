"""Play count and chart queries."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import charts, cohort
from playlytics.plans import statistics
from playlytics.queries import sql_terms as terms
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from playlytics.workspace import scratch_folder, scratch_scope

DEFAULT_ARTIST = "The Quorvels"


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per user."""
    return charts.plays_per_user(Snapshot(spark, data_dir).history())


PLAYS_PER_USER_SQL = "SELECT user_id, count(*) AS plays FROM play_history GROUP BY 1"


def plays_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per artist."""
    return charts.plays_per_artist(Snapshot(spark, data_dir).history())


PLAYS_PER_ARTIST_SQL = (
    f"SELECT {terms.ARTIST} AS artist, count(*) AS plays FROM play_history GROUP BY 1"
)


def plays_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per track, including the artist and track display names."""
    return charts.plays_per_track(Snapshot(spark, data_dir).history())


PLAYS_PER_TRACK_SQL = """
SELECT track_key, first(artist_name ORDER BY seq) AS artist_name, first(track_name ORDER BY seq) AS track_name,
       count(*) AS plays
FROM play_history GROUP BY 1
"""


def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per hour of the day."""
    return charts.plays_per_hour(Snapshot(spark, data_dir).history())


PLAYS_PER_HOUR_SQL = r"""
SELECT try_cast(regexp_extract(played_at[12:13], '^\s*[-+]?\d+\s*$') AS INT) AS hour, count(*) AS plays
FROM play_history GROUP BY 1
"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by play count."""
    return charts.top_artists(Snapshot(spark, data_dir).history())


TOP_ARTISTS_SQL = f"""
SELECT row_number() OVER (ORDER BY plays DESC, artist NULLS FIRST)::INT AS rank, *
FROM ({PLAYS_PER_ARTIST_SQL}) QUALIFY rank <= 10
"""


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks by play count."""
    return charts.top_tracks(Snapshot(spark, data_dir).history())


TOP_TRACKS_SQL = f"""
SELECT row_number() OVER (ORDER BY plays DESC, track_key NULLS FIRST)::INT AS rank, *
FROM ({PLAYS_PER_TRACK_SQL}) QUALIFY rank <= 10
"""


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table from the text archive: top artists, top tracks and plays per hour."""
    table = scratch_table(spark)
    with scratch_scope():
        statistics.history_stats(
            spark, Snapshot(spark, data_dir).history_files(), table
        )
    return table.read().select(
        "kind", "rank", "track_key", "artist_name", "track_name", "hour", "plays"
    )


HISTORY_STATS_SQL = f"""
WITH play_history AS (SELECT seq, nullif(COLUMNS(* EXCLUDE (seq)), '') FROM play_history)
SELECT kind, rank, track_key, artist_name, track_name, hour, plays FROM (
    SELECT 'top_artists' AS kind, rank, artist AS artist_name, plays FROM ({TOP_ARTISTS_SQL})
    UNION ALL BY NAME SELECT 'top_tracks' AS kind, * FROM ({TOP_TRACKS_SQL})
    UNION ALL BY NAME SELECT 'plays_per_hour' AS kind, * FROM ({PLAYS_PER_HOUR_SQL}))
"""


def artist_top_listeners(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Return an artist's top five listeners by play count in the text archive."""
    return statistics.artist_top_listeners(
        spark, Snapshot(spark, data_dir).history_files(ordered=False), artist
    )


ARTIST_TOP_LISTENERS_SQL = f"""
SELECT row_number() OVER (ORDER BY plays DESC, user_id NULLS FIRST)::INT AS rank, *
FROM (SELECT nullif(user_id, '') AS user_id, count(*) AS plays
      FROM play_history WHERE lower(artist_name) = lower('{DEFAULT_ARTIST}') GROUP BY 1)
QUALIFY rank <= 5
"""


def incremental_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored artist totals with the live slice and return them with previous and current ranks."""
    snapshot = Snapshot(spark, data_dir)
    totals = statistics.ArtistTotals(spark, scratch_folder(spark))
    totals.seed(snapshot.history())
    totals.add(snapshot.live_plays())
    return charts.artist_standings(totals.read())


INCREMENTAL_ARTIST_TOTALS_SQL = f"""
SELECT *,
       if(history_plays > 0, row_number() OVER (ORDER BY history_plays DESC, artist NULLS FIRST), NULL) AS rank_before,
       row_number() OVER (ORDER BY plays DESC, artist NULLS FIRST) AS rank_now
FROM (SELECT {terms.ARTIST} AS artist, count(*) FILTER (source = 'history') AS history_plays,
             count(*) FILTER (source = 'live') AS live_plays, count(*) AS plays
      FROM {terms.ALL_PLAYS} GROUP BY 1)
"""


def cohort_chart_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare artist rankings in the cohort and the full log to show sampling bias."""
    return cohort.cohort_chart_bias(Snapshot(spark, data_dir).table("raw_log"))


COHORT_CHART_BIAS_SQL = f"""
SELECT artist, all_plays, row_number() OVER (ORDER BY all_plays DESC, artist) AS all_rank, cohort_plays,
       if(cohort_plays > 0, row_number() OVER (ORDER BY cohort_plays DESC, artist), NULL) AS cohort_rank
FROM (SELECT {terms.ARTIST} AS artist, count(*) AS all_plays, count(drawn.user_id) AS cohort_plays
      FROM {terms.RAW_PLAYS} LEFT JOIN {terms.COHORT} AS drawn USING (user_id) GROUP BY 1)
QUALIFY all_rank <= 10 OR cohort_rank <= 10
"""


def artist_listener_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's listener concentration and the top listener's share of plays."""
    return charts.listener_concentration(Snapshot(spark, data_dir).history())


ARTIST_LISTENER_CONCENTRATION_SQL = f"""
SELECT artist, sum(plays)::BIGINT AS plays, count(*) AS listeners,
       first(user_id ORDER BY plays DESC, user_id) AS top_user_id, max(plays) AS top_plays,
       max(share) AS top_share, sum(share * share) AS concentration
FROM (SELECT *, plays / sum(plays) OVER (PARTITION BY artist) AS share FROM {terms.ARTIST_LISTENERS})
GROUP BY artist
"""


def damped_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists, log-scaling per-user play counts to limit any one user's influence."""
    return charts.damped_artist_chart(Snapshot(spark, data_dir).history())


DAMPED_ARTIST_CHART_SQL = f"""
SELECT row_number() OVER (ORDER BY round(weight, 6) DESC, artist)::INT AS rank, *,
       row_number() OVER (ORDER BY plays DESC, artist) AS plain_rank
FROM (SELECT artist, sum(ln(1 + plays)) AS weight, sum(plays)::BIGINT AS plays
      FROM {terms.ARTIST_LISTENERS} GROUP BY artist)
QUALIFY rank <= 10
"""


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks per week, with the previous week's rank and weeks on the chart."""
    return charts.weekly_track_chart(Snapshot(spark, data_dir).history())


WEEKLY_TRACK_CHART_SQL = f"""
WITH chart AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_key)::INT AS rank,
           track_key, plays
    FROM (SELECT date_trunc('week', t)::DATE AS week_start, track_key, count(*) AS plays
          FROM {terms.TIMED_PLAYS} WHERE track_key IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 10)
SELECT *,
       (SELECT rank FROM chart WHERE track_key = this.track_key AND week_start = this.week_start - 7)
           AS previous_rank,
       (SELECT count(*) FROM chart WHERE track_key = this.track_key AND week_start <= this.week_start)
           AS weeks_on_chart
FROM chart AS this
"""


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks by lift in live plays over their historical baseline."""
    snapshot = Snapshot(spark, data_dir)
    return charts.trending_tracks(snapshot.history(), snapshot.live_plays())


TRENDING_TRACKS_SQL = f"""
WITH counts AS (SELECT track_key, count(*) FILTER (source = 'history') AS history_plays,
                       count(*) FILTER (source = 'live') AS live_plays
                FROM {terms.ALL_PLAYS} WHERE track_key IS NOT NULL GROUP BY 1),
     scaled AS (SELECT *, coalesce(history_plays * sum(live_plays) OVER ()
                                   / nullif(sum(history_plays) OVER (), 0), 0) AS expected FROM counts)
SELECT row_number() OVER (ORDER BY round(lift, 6) DESC, track_key)::INT AS rank, *
FROM (SELECT *, (live_plays + 1) / (expected + 1) AS lift FROM scaled WHERE live_plays > 0)
QUALIFY rank <= 10
"""
