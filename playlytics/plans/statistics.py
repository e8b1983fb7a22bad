"""Statistics jobs: archive charts, incremental artist totals and word counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import charts, words
from playlytics.operators.frames import merge_counts
from playlytics.operators.quality import table_fingerprint
from playlytics.plans.reports import log_report
from playlytics.schemas import (
    KEYED_PLAY,
    STATISTIC_KINDS,
    WireNames,
    resolve_wire_names,
)
from playlytics.sources.batched import AppendTable
from playlytics.sources.play_files import Files, read_history, read_lines
from playlytics.sources.tables import Table
from playlytics.workspace import scratch_scope


@dataclass(frozen=True)
class StatsReport:
    """Number of archived plays read to compute the statistics."""

    plays_read: int


@scratch_scope()
def history_stats(
    spark: SparkSession,
    archive_path: Files,
    table: Table,
    n: int = 10,
    wire_names: WireNames = None,
) -> StatsReport:
    """Overwrite the statistics table with the top ``n`` artists and tracks and the plays per hour.

    ``wire_names`` can rename the three ``kind`` values.
    """
    stats = charts.history_stats(read_history(spark, archive_path), n)
    artist_kind, track_kind, hour_kind = resolve_wire_names(
        STATISTIC_KINDS, wire_names
    ).values()
    table.replace(_of_kind(artist_kind, stats.top_artists))
    table.append(_of_kind(track_kind, stats.top_tracks))
    table.append(_of_kind(hour_kind, stats.plays_per_hour))
    return log_report(StatsReport(stats.plays))


def artist_top_listeners(
    spark: SparkSession, archive_path: Files, artist: str, n: int = 5
) -> DataFrame:
    """Return an artist's top listeners in the archive, to check whether one account dominates the play count."""
    return charts.top_listeners(
        read_history(spark, archive_path, ordered=False), artist, n
    )


def word_count(spark: SparkSession, text_path: str, table: Table) -> None:
    """Overwrite the table with the word counts for a directory of text files."""
    table.replace(words.word_count(read_lines(spark, text_path, ordered=False), "line"))


class ArtistTotals:
    """Play counts per artist, seeded from the history and updated incrementally with each live slice."""

    _SCHEMA = "slice_id string, artist string, history_plays bigint, live_plays bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = AppendTable(spark, path, self._SCHEMA)

    def seed(self, history: DataFrame) -> None:
        """Initialize the totals from the history, unless they already exist."""
        self._counts.seed(
            self._tally(
                history, "history", history_plays=F.col("plays"), live_plays=F.lit(0)
            )
        )

    def add(self, live: DataFrame, slice_id: str | None = None) -> None:
        """Append a slice's counts unless already present. ``slice_id`` defaults to a fingerprint of its content."""
        slice_id = slice_id or "{}-{}".format(
            *table_fingerprint(live.select(*KEYED_PLAY.names)).first()
        )
        if self._counts.read().filter(F.col("slice_id") == slice_id).isEmpty():
            self._counts.append(
                self._tally(
                    live, slice_id, history_plays=F.lit(0), live_plays=F.col("plays")
                )
            )

    def read(self) -> DataFrame:
        """Return one row per artist, with ``history_plays`` and ``live_plays``."""
        return merge_counts("artist", self._counts.read().drop("slice_id"))

    @staticmethod
    def _tally(plays: DataFrame, slice_id: str, **count_cols: Column) -> DataFrame:
        return charts.plays_per_artist(plays).withColumns(
            {"slice_id": F.lit(slice_id), **count_cols}
        )


def _of_kind(kind: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "*")
