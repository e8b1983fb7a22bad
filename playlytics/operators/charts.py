"""Play counts and chart rankings. Ties are broken by name or key in ascending order, nulls first."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions.text import normalize_chart_artist, empty_as_null
from playlytics.functions.times import extract_hour
from playlytics.operators.catalog import (
    SPELLING_COLUMNS,
    first_spelling,
    count_spellings,
)
from playlytics.operators.frames import merge_counts, total
from playlytics.operators.plays import filter_by_artist, with_artist, with_utc_datetime
from playlytics.operators.ranking import with_row_number, top_n, top_n_per_group
from playlytics.workspace import materialize_with


class HistoryStats(NamedTuple):
    """Total play count, top artists, top tracks and hourly play counts for an archive."""

    plays: int
    top_artists: DataFrame
    top_tracks: DataFrame
    plays_per_hour: DataFrame


def count_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``plays`` in each group."""
    return plays.groupBy(*group_cols).agg(F.count("*").alias("plays"))


def plays_per_user(plays: DataFrame) -> DataFrame:
    """Count plays per listener."""
    return count_plays(plays, "user_id")


def plays_per_artist(plays: DataFrame) -> DataFrame:
    """Count plays per normalized artist name."""
    return count_plays(plays, normalize_chart_artist().alias("artist"))


def plays_per_track(plays: DataFrame) -> DataFrame:
    """Count plays per track, taking the artist and track names from its first play."""
    return _track_totals(count_spellings(plays))


def plays_per_hour(plays: DataFrame) -> DataFrame:
    """Count plays per UTC hour of the day. Plays with an unparseable hour are grouped under null."""
    return count_plays(plays, extract_hour("played_at").alias("hour"))


def top_artists(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most played artists."""
    return _top_by_plays(plays_per_artist(plays), "artist", n)


def top_tracks(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most played tracks."""
    return _top_by_plays(plays_per_track(plays), "track_key", n)


def top_listeners(plays: DataFrame, artist: str, n: int = 5) -> DataFrame:
    """Return an artist's top ``n`` listeners by play count. Plays without a user count as one listener."""
    artist_plays = filter_by_artist(plays, artist).withColumn(
        "user_id", empty_as_null("user_id")
    )
    return _top_by_plays(plays_per_user(artist_plays), "user_id", n)


def history_stats(plays: DataFrame, n: int = 10) -> HistoryStats:
    """Compute the top artists, top tracks and hourly counts in a single scan of the plays."""
    plays_with_hour = plays.withColumn("hour", extract_hour("played_at"))
    counts, totals = materialize_with(
        plays_with_hour.groupingSets(
            [SPELLING_COLUMNS, ["hour"]], *SPELLING_COLUMNS, "hour"
        ).agg(
            (F.grouping("hour") == 0).alias("by_hour"),
            F.count("*").alias("plays"),
            F.min("seq").alias("seq"),
        ),
        plays=total(F.when(F.col("by_hour"), F.col("plays"))),
    )
    spellings = counts.filter(~F.col("by_hour"))
    artists = spellings.groupBy(normalize_chart_artist().alias("artist_name")).agg(
        F.sum("plays").alias("plays")
    )
    return HistoryStats(
        plays=totals["plays"],
        top_artists=_top_by_plays(artists, "artist_name", n),
        top_tracks=_top_by_plays(_track_totals(spellings), "track_key", n),
        plays_per_hour=counts.filter("by_hour").select("hour", "plays"),
    )


def artist_standings(totals: DataFrame) -> DataFrame:
    """Rank every artist before and after the live plays, given ``history_plays`` and ``live_plays``."""
    standings = totals.withColumn("plays", F.col("history_plays") + F.col("live_plays"))
    standings = with_row_number(
        standings, [F.desc("history_plays"), "artist"], "rank_before"
    )
    standings = with_row_number(standings, [F.desc("plays"), "artist"], "rank_now")
    return standings.withColumn(
        "rank_before", F.when(F.col("history_plays") > 0, F.col("rank_before"))
    )


def listener_concentration(plays: DataFrame) -> DataFrame:
    """Measure how concentrated each artist's plays are among their listeners.

    ``concentration`` is the Herfindahl index of the listeners' shares: 1 for a single listener.
    """
    top_listener = F.min_by("user_id", F.struct(-F.col("plays"), "user_id"))
    return (
        count_plays(with_artist(plays), "artist", "user_id")
        .groupBy("artist")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            top_listener.alias("top_user_id"),
            F.max("plays").alias("top_plays"),
            (F.max("plays") / F.sum("plays")).alias("top_share"),
            (F.sum(F.pow("plays", 2)) / F.pow(F.sum("plays"), 2)).alias(
                "concentration"
            ),
        )
    )


def damped_artist_chart(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` artists by ``ln(1 + plays)`` summed over listeners, with their rank by raw play count."""
    artists = (
        count_plays(with_artist(plays), "artist", "user_id")
        .groupBy("artist")
        .agg(F.sum(F.log1p("plays")).alias("weight"), F.sum("plays").alias("plays"))
    )
    ranked = with_row_number(artists, [F.desc("plays"), "artist"], "plain_rank")
    return top_n(ranked, [F.round("weight", 6).desc(), "artist"], n)


def weekly_track_chart(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` tracks per week (starting Monday), with last week's rank and weeks on the chart."""
    week = F.trunc(F.col("clock").cast("date"), "week").alias("week_start")
    counts = count_plays(
        with_utc_datetime(plays.filter(F.isnotnull("track_key"))), week, "track_key"
    )
    track_window = Window.partitionBy("track_key").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(track_window)) == 7
    )
    return top_n_per_group(
        counts, "week_start", [F.desc("plays"), "track_key"], n
    ).withColumns(
        {
            "previous_rank": F.when(
                charted_last_week, F.lag("rank").over(track_window)
            ),
            "weeks_on_chart": F.row_number().over(track_window).cast("bigint"),
        }
    )


def trending_tracks(history: DataFrame, live: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` tracks by lift: live plays relative to those expected from their historical share."""

    def count_by_track(plays: DataFrame, count_col: str) -> DataFrame:
        counts = count_plays(plays.filter(F.isnotnull("track_key")), "track_key")
        return counts.withColumnRenamed("plays", count_col)

    tracks, totals = materialize_with(
        merge_counts(
            "track_key",
            count_by_track(history, "history_plays"),
            count_by_track(live, "live_plays"),
        ),
        history=total("history_plays"),
        live=total("live_plays"),
    )
    expected = (
        F.col("history_plays").cast("double")
        * totals["live"]
        / max(totals["history"], 1)
    )
    scored = tracks.filter(F.col("live_plays") > 0).withColumns(
        {"expected": expected, "lift": (F.col("live_plays") + 1) / (expected + 1)}
    )
    return top_n(scored, [F.round("lift", 6).desc(), "track_key"], n)


def _track_totals(spellings: DataFrame) -> DataFrame:
    return first_spelling(spellings, plays=F.sum("plays"))


def _top_by_plays(totals: DataFrame, key: str, n: int) -> DataFrame:
    return top_n(totals, [F.desc("plays"), key], n)
