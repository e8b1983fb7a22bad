"""Build the track catalogue, which holds one display spelling per track key.

Plays are ordered by ``seq``. They are first reduced to distinct spellings with a hash aggregation,
so name comparisons run on far fewer rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import has_text
from playlytics.operators.frames import union_all, total
from playlytics.operators.plays import has_display_names, filter_named_plays

SPELLING_COLUMNS = ("track_key", "artist_name", "track_name")
_SOURCES = ("history", "live")


def count_spellings(plays: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per track key and spelling, with its ``plays`` count and earliest ``seq``."""
    return plays.groupBy(*extra_keys, *SPELLING_COLUMNS).agg(
        F.count("*").alias("plays"), F.min("seq").alias("seq")
    )


def first_spelling(
    spellings: DataFrame, order_by: Column | str = "seq", **aggregates: Column
) -> DataFrame:
    """Return the artist and track names from each track key's first row, plus any extra ``aggregates``."""
    names = F.min_by(F.struct("artist_name", "track_name"), order_by).alias("names")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        spellings.groupBy("track_key")
        .agg(names, *extra_aggs)
        .select("track_key", "names.*", *aggregates)
    )


def track_labels(plays: DataFrame) -> DataFrame:
    """Return the artist and track names from each track key's first play, even if they are blank."""
    return first_spelling(count_spellings(plays))


def union_plays(history: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Union history and live plays. Ordering by ``source``, then ``seq``, puts the history first."""
    inputs = [
        (source, plays)
        for source, plays in zip(_SOURCES, (history, live))
        if plays is not None
    ]
    return union_all(
        *[plays.withColumn("source", F.lit(source)) for source, plays in inputs]
    )


def source_spellings(history: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Count spellings per source, as the shared input to ``build_catalog`` and ``catalog_audit``."""
    return count_spellings(union_plays(history, live), "source")


def build_catalog(spellings: DataFrame) -> DataFrame:
    """Build the catalogue from ``source_spellings`` output, using each track key's first non-blank spelling."""
    return first_spelling(filter_named_plays(spellings), F.struct("source", "seq"))


def catalog_audit(spellings: DataFrame) -> DataFrame:
    """Report lines read, lines skipped and cumulative catalogue size per source in ``source_spellings`` output."""
    per_key = spellings.groupBy(
        F.when(has_display_names(), F.col("track_key")).alias("key")
    ).agg(
        F.min("source").alias("first_source"),
        *[
            F.sum(F.when(F.col("source") == source, F.col("plays"))).alias(source)
            for source in _SOURCES
        ],
    )
    source_stats = [
        F.struct(
            F.lit(source).alias("source"),
            total(source).alias("lines_read"),
            total(F.when(F.isnull("key"), F.col(source))).alias("lines_skipped"),
            F.count_if(F.isnotnull("key") & (F.col("first_source") <= source)).alias(
                "catalog_size"
            ),
        )
        for source in _SOURCES
    ]
    return per_key.agg(F.array(*source_stats).alias("accounts")).select(
        F.inline("accounts")
    )


def catalog_changes(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the catalogue entries to upsert from new plays, with a ``status`` of ``added`` or ``repaired``.

    An existing entry is repaired if either of its names is blank. Complete entries are never updated.
    """
    existing = catalog.select(
        "track_key",
        (has_text("artist_name") & has_text("track_name")).alias("complete"),
    )
    status = F.when(F.isnull("complete"), "added").when(~F.col("complete"), "repaired")
    return (
        track_labels(filter_named_plays(plays))
        .join(existing, "track_key", "left")
        .select(*SPELLING_COLUMNS, status.alias("status"))
        .filter(F.isnotnull("status"))
    )


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two catalogues and return the entries that were ``added``, ``removed`` or ``respelled``."""

    def select_names(catalog: DataFrame, version: str) -> DataFrame:
        return catalog.select(
            "track_key", F.struct("artist_name", "track_name").alias(version)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("respelled")
    )
    name_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in SPELLING_COLUMNS[1:]
    ]
    return (
        select_names(old, "old")
        .join(select_names(new, "new"), "track_key", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("track_key", change_type.alias("change"), *name_cols)
    )


def spelling_variants(plays: DataFrame) -> DataFrame:
    """Return tracks that have multiple spellings, each with its most played spelling.

    ``is_first`` indicates whether the catalogue already uses that spelling.
    """
    top_spelling = F.min_by(
        F.struct("artist_name", "track_name", "plays", "seq"),
        F.struct(-F.col("plays"), "seq"),
    )
    return (
        count_spellings(filter_named_plays(plays))
        .groupBy("track_key")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("plays").alias("plays"),
            F.min("seq").alias("first_seq"),
            top_spelling.alias("commonest"),
        )
        .filter(F.col("spellings") > 1)
        .select(
            "track_key",
            "spellings",
            "plays",
            "commonest.artist_name",
            "commonest.track_name",
            F.col("commonest.plays").alias("spelling_plays"),
            (F.col("commonest.seq") == F.col("first_seq")).alias("is_first"),
        )
    )
