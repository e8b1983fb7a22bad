"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import lookalikes, sketches
from playlytics.operators.lines import parse_strict
from playlytics.operators.plays import with_track_key
from playlytics.schemas import RAW_PLAY
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct listeners per artist from stored monthly sketches."""
    sketch_table = scratch_table(spark)
    sketch_table.replace(
        sketches.build_audience_sketches(Snapshot(spark, data_dir).history())
    )
    return sketches.estimate_audiences(sketch_table.read())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of play and listener counts to help choose activity thresholds."""
    return sketches.estimate_activity_quantiles(Snapshot(spark, data_dir).history())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks (at least 0.1% of the raw log's plays) using bounded memory."""
    plays_df = parse_strict(Snapshot(spark, data_dir).table("raw_log"), RAW_PLAY)
    return sketches.find_heavy_hitter_tracks(with_track_key(plays_df))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with near-duplicate track sets, which inflate listener counts."""
    return lookalikes.similar_listeners(Snapshot(spark, data_dir).history())
