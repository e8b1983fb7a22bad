"""Sessionization of plays, and transitions between consecutive plays within a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions.times import format_epoch_second
from playlytics.operators.frames import total
from playlytics.operators.ordered import OrderedGroups
from playlytics.operators.plays import with_artist, with_epoch_seconds
from playlytics.operators.ranking import top_n_per_group
from playlytics.operators.skew import find_hot_keys
from playlytics.workspace import materialize

# Inactivity timeout in seconds: a longer gap between plays ends the session.
SESSION_GAP = 1800


def listening_sessions(plays: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, numbered per listener, with its start, end, play count and distinct track count."""
    timeline = _build_user_timelines(plays, "track_key").with_previous(
        "previous", F.col("second")
    )
    is_new_session = F.coalesce(F.col("second") - F.col("previous") > gap, F.lit(True))
    numbered = timeline.with_count_before("opened", is_new_session).rows
    return numbered.groupBy(
        "user_id", (F.col("opened") + is_new_session.cast("bigint")).alias("session_no")
    ).agg(
        format_epoch_second(F.min("second")).alias("started_at"),
        format_epoch_second(F.max("second")).alias("ended_at"),
        F.count("*").alias("plays"),
        F.count_distinct("track_key").alias("tracks"),
    )


def count_transitions(
    plays: DataFrame, item_col: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Count direct transitions between different values of ``item_col`` within a session.

    The result is a weighted edge list: ``source``, ``target`` and ``weight``.
    """
    transitions = _pair_consecutive_plays(plays, item_col, gap).filter(
        F.col("source") != F.col("target")
    )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def count_artist_transitions(plays: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return artist-to-artist transition counts as a weighted edge list."""
    return count_transitions(with_artist(plays), "artist", gap)


def next_track_transitions(
    plays: DataFrame, n: int = 5, gap: int = SESSION_GAP
) -> DataFrame:
    """Return each track's ``n`` most frequent next tracks, with their share of all its outgoing transitions."""
    transitions = materialize(
        count_transitions(plays, "track_key", gap).toDF(
            "track_key", "next_key", "transitions"
        )
    )
    outgoing_totals = transitions.groupBy("track_key").agg(
        F.sum("transitions").alias("leaving")
    )
    return (
        top_n_per_group(
            transitions, "track_key", [F.desc("transitions"), "next_key"], n
        )
        .join(outgoing_totals, "track_key")
        .withColumn("probability", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def track_skip_rates(plays: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute each track's median play duration and skip rate. A skip lasts less than half the median.

    The log has no durations, so they are inferred from the start of the next play in the session.
    ``usual_seconds`` is the lower median. A track has at most ``gap`` distinct durations, which bounds
    the window partitions regardless of its play count.
    """
    duration_counts = (
        _pair_consecutive_plays(plays, "track_key", gap)
        .filter(F.col("seconds") > 0)
        .groupBy(F.col("source").alias("track_key"), "seconds")
        .agg(F.count("*").alias("plays"))
    )
    track_window = Window.partitionBy("track_key")
    at_or_above_median = 2 * F.sum("plays").over(
        track_window.orderBy("seconds")
    ) >= F.sum("plays").over(track_window)
    skips = total(F.when(2 * F.col("seconds") < F.col("usual_seconds"), F.col("plays")))
    return (
        duration_counts.withColumn(
            "upper_half", F.when(at_or_above_median, F.col("seconds"))
        )
        .withColumn("usual_seconds", F.min("upper_half").over(track_window))
        .groupBy("track_key", "usual_seconds")
        .agg(
            F.sum("plays").alias("timed_plays"),
            skips.alias("skips"),
            (skips / F.sum("plays")).alias("skip_rate"),
        )
    )


def _pair_consecutive_plays(plays: DataFrame, item_col: str, gap: int) -> DataFrame:
    """Return the ``source`` item, ``target`` item and elapsed ``seconds`` for consecutive plays in a session."""
    lagged = _build_user_timelines(
        plays.filter(F.isnotnull(item_col)), item_col
    ).with_previous("previous", F.struct("second", item_col))
    return lagged.rows.select(
        F.col("previous")[item_col].alias("source"),
        F.col(item_col).alias("target"),
        (F.col("second") - F.col("previous.second")).alias("seconds"),
    ).filter(F.col("seconds") <= gap)


def _build_user_timelines(plays: DataFrame, item_col: str) -> OrderedGroups:
    events = with_epoch_seconds(plays.filter(F.isnotnull("user_id"))).select(
        "user_id", "second", "seq", item_col
    )
    return OrderedGroups.of(
        events, ["user_id"], ["second", "seq"], find_hot_keys(plays, "user_id")
    )
