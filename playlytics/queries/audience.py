"""Queries on listener activity over time."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import audience, lapse, sessions
from playlytics.queries import sql_terms as terms
from playlytics.schemas import CUTOFF
from playlytics.sources.snapshot import Snapshot


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and hour, with subtotals and a grand total."""
    return audience.weekday_hour_profile(Snapshot(spark, data_dir).history())


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT isodow(t)::INT AS weekday, hour(t)::INT AS hour, user_id FROM {terms.TIMED_PLAYS})
GROUP BY CUBE (weekday, hour) HAVING count(*) > 0
"""


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play, track and artist counts, top artist, active period and longest streak."""
    return audience.listener_profiles(Snapshot(spark, data_dir).history())


LISTENER_PROFILES_SQL = f"""
WITH volume AS (SELECT user_id, count(*) AS plays, count(DISTINCT track_key) AS tracks
                FROM play_history WHERE user_id IS NOT NULL GROUP BY 1),
     taste AS (SELECT user_id, count(*) AS artists, first(artist ORDER BY plays DESC, artist) AS top_artist
               FROM {terms.ARTIST_LISTENERS} GROUP BY 1),
     days AS (SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
              FROM (SELECT DISTINCT user_id, t::DATE AS day FROM {terms.TIMED_PLAYS})),
     periods AS (SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
                        max(streak) AS longest_streak
                 FROM (SELECT *, count(*) OVER (PARTITION BY user_id, run) AS streak FROM days) GROUP BY 1)
SELECT user_id, plays, tracks, coalesce(artists, 0) AS artists, top_artist, first_day, last_day,
       coalesce(active_days, 0) AS active_days, coalesce(longest_streak, 0) AS longest_streak
FROM volume LEFT JOIN taste USING (user_id) LEFT JOIN periods USING (user_id)
"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after a gap of more than 30 minutes."""
    return sessions.listening_sessions(Snapshot(spark, data_dir).history())


LISTENING_SESSIONS_SQL = f"""
SELECT user_id, session_no, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays,
       count(DISTINCT track_key) AS tracks
FROM {terms.numbered_sessions(terms.TIMED_PLAYS)} GROUP BY 1, 2
"""


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's skip rate and median play duration, inferred from the start of the next play."""
    return sessions.track_skip_rates(Snapshot(spark, data_dir).history())


TRACK_SKIP_RATES_SQL = f"""
WITH timed AS (
    SELECT track_key, (epoch(lead(t) OVER (PARTITION BY user_id ORDER BY t, seq)) - epoch(t))::BIGINT AS seconds
    FROM {terms.TIMED_PLAYS} WHERE user_id IS NOT NULL AND track_key IS NOT NULL QUALIFY seconds BETWEEN 1 AND 1800)
SELECT track_key, usual_seconds, count(*) AS timed_plays, count(*) FILTER (seconds < usual_seconds / 2) AS skips,
       skips / timed_plays AS skip_rate
FROM timed JOIN (SELECT track_key, quantile_disc(seconds, 0.5) AS usual_seconds FROM timed GROUP BY 1) USING (track_key)
GROUP BY 1, 2
"""


def account_sharing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account signals of activity that is implausible for one person and distorts the charts."""
    return audience.account_sharing_signals(Snapshot(spark, data_dir).history())


ACCOUNT_SHARING_SIGNALS_SQL = f"""
SELECT user_id, count(*) AS plays, max(in_day) AS busiest_day_plays, max(hours)::INT AS longest_day_hours,
       count(DISTINCT date_trunc('minute', t)) FILTER (in_minute > 2) AS crowded_minutes
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, date_trunc('minute', t)) AS in_minute,
             count(*) OVER same_day AS in_day, count(DISTINCT hour(t)) OVER same_day AS hours
      FROM (SELECT DISTINCT user_id, t, track_key FROM {terms.TIMED_PLAYS} WHERE user_id IS NOT NULL)
      WINDOW same_day AS (PARTITION BY user_id, t::DATE))
GROUP BY 1
"""


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, grouping listeners by their first active month."""
    return audience.monthly_retention(Snapshot(spark, data_dir).history())


MONTHLY_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', t)::DATE AS month
                FROM {terms.TIMED_PLAYS} WHERE user_id IS NOT NULL),
     cohorts AS (SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
                 FROM months GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS listeners,
       cohort_size, count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (user_id) GROUP BY cohort_month, month, cohort_size
"""


def monthly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly discovery rate: the share of plays that are a listener's first play of a track."""
    return audience.monthly_discovery(Snapshot(spark, data_dir).history())


MONTHLY_DISCOVERY_SQL = f"""
SELECT date_trunc('month', t)::DATE AS month_start, count(*) AS plays,
       count(*) FILTER (hearing = 1) AS first_listens, count(*) FILTER (airing = 1) AS new_tracks,
       first_listens / plays AS discovery_rate
FROM (SELECT t, row_number() OVER (PARTITION BY user_id, track_key ORDER BY t) AS hearing,
             row_number() OVER (PARTITION BY track_key ORDER BY t) AS airing
      FROM {terms.TIMED_PLAYS} WHERE user_id IS NOT NULL AND track_key IS NOT NULL)
GROUP BY 1
"""


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners for each day over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_active_listeners(Snapshot(spark, data_dir).history())


ROLLING_ACTIVE_LISTENERS_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, t::DATE AS day FROM {terms.TIMED_PLAYS} WHERE user_id IS NOT NULL)
SELECT day + age::INT AS play_date, count(DISTINCT user_id) FILTER (age < 1) AS listeners_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS listeners_7d, count(DISTINCT user_id) AS listeners_28d
FROM (SELECT *, unnest(range(28)) AS age FROM days) GROUP BY 1 HAVING listeners_1d > 0
"""


def predict_lapsed_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's churn risk, where churn means no plays in the two weeks after the cutoff."""
    return lapse.predict_churn_risk(
        Snapshot(spark, data_dir).history(), datetime.date.fromisoformat(CUTOFF)
    )
