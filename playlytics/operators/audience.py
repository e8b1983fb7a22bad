"""Audience metrics with exact counts: profiles, retention, discovery and active listeners.

Plays are aggregated to one row per listener and day or month before any window function. Window
partition size is therefore bounded by the date range rather than by an account's play count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.charts import count_plays
from playlytics.operators.frames import merge_counts
from playlytics.operators.plays import with_artist, with_utc_datetime


def daily_plays(plays: DataFrame) -> DataFrame:
    """Count plays per listener and UTC ``day``, excluding plays that are missing either."""
    return count_plays(
        with_utc_datetime(plays.filter(F.isnotnull("user_id"))),
        "user_id",
        _day().alias("day"),
    )


def weekday_hour_profile(plays: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday (1 is Monday) and hour. Null marks a subtotal over that column."""
    weekday = (F.weekday(_day()) + 1).alias("weekday")
    hour = F.hour("clock").alias("hour")
    return (
        count_plays(with_utc_datetime(plays), weekday, hour, "user_id")
        .cube("weekday", "hour")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )


def listener_profiles(plays: DataFrame) -> DataFrame:
    """Return each listener's play, track and artist counts, top artist, active period and longest daily streak."""
    play_stats = (
        count_plays(plays.filter(F.isnotnull("user_id")), "user_id", "track_key")
        .groupBy("user_id")
        .agg(F.sum("plays").alias("plays"), F.count("track_key").alias("tracks"))
    )
    top_artist = F.min_by("artist", F.struct(-F.col("plays"), "artist"))
    artist_stats = (
        count_plays(with_artist(plays), "user_id", "artist")
        .groupBy("user_id")
        .agg(F.count("*").alias("artists"), top_artist.alias("top_artist"))
    )
    profiles = play_stats.join(artist_stats, "user_id", "left").join(
        _active_periods(plays), "user_id", "left"
    )
    return profiles.fillna(0, ["artists", "active_days", "longest_streak"])


def account_sharing_signals(plays: DataFrame, max_per_minute: int = 2) -> DataFrame:
    """Compute per-account indicators of account sharing or bot activity.

    ``crowded_minutes`` counts the minutes in which more than ``max_per_minute`` plays started, and
    ``longest_day_hours`` is the maximum number of active hours in a day. Plays are deduplicated first.
    """
    distinct_plays = (
        with_utc_datetime(plays.filter(F.isnotnull("user_id")))
        .select("user_id", "clock", "track_key")
        .distinct()
    )
    minute_cols = _day().alias("day"), F.hour("clock").alias("hour"), F.minute("clock")
    return (
        count_plays(distinct_plays, "user_id", *minute_cols)
        .groupBy("user_id", "day")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_if(F.col("plays") > max_per_minute).alias("crowded_minutes"),
            F.bit_count(F.bit_or(F.expr("1 << hour"))).alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.max("plays").alias("busiest_day_plays"),
            F.max("hours").alias("longest_day_hours"),
            F.sum("crowded_minutes").alias("crowded_minutes"),
        )
    )


def monthly_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping listeners into cohorts by their first active month."""
    active_months = (
        with_utc_datetime(plays.filter(F.isnotnull("user_id")))
        .select("user_id", _month())
        .distinct()
    )
    cohort_month = F.min("month_start").over(Window.partitionBy("user_id"))
    months_since = _month_number("month_start") - _month_number("cohort_month")
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("listeners"))
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def monthly_discovery(plays: DataFrame) -> DataFrame:
    """Count each month's plays, first plays of a track by a listener, and tracks no one had played before."""
    valid_plays = with_utc_datetime(
        plays.filter(F.isnotnull("user_id") & F.isnotnull("track_key"))
    )
    first_listens = (
        valid_plays.groupBy("user_id", "track_key")
        .agg(F.min(_month()).alias("month_start"))
        .groupBy("track_key", "month_start")
        .agg(F.count("*").alias("first_listens"))
    )
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy("track_key")
    )
    discoveries = first_listens.withColumn(
        "new_tracks", is_first_month.cast("bigint")
    ).drop("track_key")
    monthly_counts = merge_counts(
        "month_start", count_plays(valid_plays, _month()), discoveries
    )
    return monthly_counts.withColumn(
        "discovery_rate", F.col("first_listens") / F.col("plays")
    )


def rolling_active_listeners(
    plays: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with plays, count distinct listeners over trailing windows of ``window_sizes`` days.

    Each active day opens an interval that ends when the window expires or on the listener's next
    active day. A listener's intervals never overlap, so a running sum of +1 at each start and -1 at
    each end gives the exact count, at a cost independent of the window size.
    """
    count_cols = [f"listeners_{size}d" for size in window_sizes]

    def build_event(day: Column, played: bool, deltas: Sequence[int]) -> Column:
        delta_cols = [
            F.lit(delta).alias(name) for delta, name in zip(deltas, count_cols)
        ]
        return F.struct(
            day.alias("play_date"), F.lit(played).alias("played"), *delta_cols
        )

    start_event = build_event(F.col("day"), True, [1] * len(window_sizes))
    end_events = [
        build_event(
            F.least("next_day", F.date_add("day", size)),
            False,
            [-(size == other) for other in window_sizes],
        )
        for size in window_sizes
    ]
    daily_deltas = (
        daily_plays(plays)
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
        .select(F.inline(F.array(start_event, *end_events)))
        .groupBy("play_date")
        .agg(
            F.bool_or("played").alias("played"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_totals = {
        name: F.sum(name).over(Window.orderBy("play_date")) for name in count_cols
    }
    return daily_deltas.withColumns(running_totals).filter("played").drop("played")


def _active_periods(plays: DataFrame) -> DataFrame:
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    return (
        daily_plays(plays)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def _day() -> Column:
    return F.col("clock").cast("date")


def _month() -> Column:
    return F.trunc(_day(), "month").alias("month_start")


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
