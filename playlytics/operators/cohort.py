"""Sample a reproducible cohort of active listeners from a raw log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playlytics.functions.text import normalize_chart_artist
from playlytics.operators.frames import broadcast_if_small, total
from playlytics.operators.lines import SEPARATOR, split_lines
from playlytics.operators.plays import split_label
from playlytics.operators.ranking import with_row_number
from playlytics.schemas import CUTOFF, RAW_PLAY
from playlytics.workspace import materialize


@dataclass(frozen=True)
class CohortRule:
    """Settings for sampling ``size`` users from those with at least ``min_plays`` lines in the log."""

    min_plays: int = 1000
    size: int = 100
    seed: int = 42


def line_user() -> Column:
    """Extract the user ID before the first tab, even from a malformed line. Null if the line has no tab."""
    return F.when(
        F.col("line").contains(SEPARATOR), F.substring_index("line", SEPARATOR, 1)
    )


def user_lines(lines: DataFrame) -> DataFrame:
    """Add a ``user_id`` column and drop lines that have no separator."""
    return lines.withColumn("user_id", line_user()).filter(
        F.col("line").contains(SEPARATOR)
    )


def active_users(
    activity: DataFrame, min_plays: int = CohortRule.min_plays
) -> DataFrame:
    """Filter to users whose ``plays`` count is at least ``min_plays``."""
    return activity.filter(F.col("plays") >= min_plays)


def sample_users(
    users: DataFrame, n: int = CohortRule.size, seed: int = CohortRule.seed
) -> DataFrame:
    """Sample ``n`` users, or return all of them if there are fewer.

    Users are ordered by a seeded hash of their ID, so the sample is independent of partitioning and row order.
    """
    user_hash = F.md5(F.concat(F.lit(f"{seed}:"), "user_id"))
    return users.orderBy(user_hash, "user_id").limit(n)


def draw_cohort(activity: DataFrame, rule: CohortRule) -> DataFrame:
    """Return the IDs of the sampled users, given each user's ``plays`` count."""
    sampled_users = sample_users(
        active_users(activity, rule.min_plays), rule.size, rule.seed
    )
    return broadcast_if_small(sampled_users.select("user_id"), rule.size)


def cohort_plays(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Filter plays to the given users."""
    return plays.join(users, "user_id", "left_semi")


def cohort_summary(
    lines: DataFrame, rule: CohortRule = CohortRule(), cutoff: str = CUTOFF
) -> DataFrame:
    """Return one row counting total, eligible and sampled users, and cohort plays on each side of ``cutoff``."""
    split = F.when(F.col("field_count") == len(RAW_PLAY), split_label(cutoff))
    activity = materialize(
        _group_by_line_user(lines).agg(
            F.count("*").alias("plays"),
            F.count_if(split == "history").alias("history_lines"),
            F.count_if(split == "live").alias("slice_lines"),
        )
    )
    return _flag_cohort_users(activity, activity, rule).agg(
        F.count("*").alias("users_seen"),
        F.count_if(F.col("plays") >= rule.min_plays).alias("users_eligible"),
        F.count("drawn").alias("users_drawn"),
        *[_cohort_total(name).alias(name) for name in ("history_lines", "slice_lines")],
    )


def cohort_chart_bias(
    lines: DataFrame, rule: CohortRule = CohortRule(), n: int = 10
) -> DataFrame:
    """Return artists in the top ``n`` of either the full log or the cohort, with their rank in both charts."""
    counts = materialize(
        _group_by_line_user(lines, "artist_name").agg(F.count("*").alias("plays"))
    )
    activity = counts.groupBy("user_id").agg(F.sum("plays").alias("plays"))
    artists = (
        _flag_cohort_users(counts.filter(F.isnotnull("artist_name")), activity, rule)
        .groupBy(normalize_chart_artist().alias("artist"))
        .agg(
            F.sum("plays").alias("all_plays"),
            _cohort_total("plays").alias("cohort_plays"),
        )
    )
    ranked = with_row_number(artists, [F.desc("all_plays"), "artist"], "all_rank")
    ranked = with_row_number(ranked, [F.desc("cohort_plays"), "artist"], "cohort_rank")
    return (
        ranked.withColumn(
            "cohort_rank", F.when(F.col("cohort_plays") > 0, F.col("cohort_rank"))
        )
        .filter(F.least("all_rank", "cohort_rank") <= n)
        .select("artist", "all_plays", "all_rank", "cohort_plays", "cohort_rank")
    )


def _group_by_line_user(lines: DataFrame, *extra_keys: str) -> GroupedData:
    parsed = split_lines(lines.filter(F.col("line").contains(SEPARATOR)), RAW_PLAY)
    return parsed.groupBy(line_user().alias("user_id"), *extra_keys)


def _flag_cohort_users(
    df: DataFrame, activity: DataFrame, rule: CohortRule
) -> DataFrame:
    return df.join(
        draw_cohort(activity, rule).withColumn("drawn", F.lit(True)), "user_id", "left"
    )


def _cohort_total(col_name: str) -> Column:
    return total(F.when(F.col("drawn"), F.col(col_name)))
