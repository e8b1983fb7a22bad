"""Exact deduplication by content hash, verified byte by byte. Everything runs in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import content_hash, doc_id_sort_key, stage, stage_lookup
from playlytics.operators.frames import with_column_once
from playlytics.operators.skew import salted_join


def exact_duplicates(
    documents: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its content.

    Rows are duplicates if their ``content``, by default the text, is equal; null is treated as empty. The
    row with the lowest ``rank`` is kept, with ties broken by smallest ``doc_id``, nulls last.
    If rows are still tied, exactly one is marked ``kept``. Other columns are ignored.

    The first scan shuffles only hashes. The second retains the content of rows with a duplicate hash
    and groups them by their bytes, so hash collisions cannot cause false matches. Duplicates are
    combined map-side before each shuffle, and very large groups are salted.
    """
    content = F.coalesce(F.col("text") if content is None else content, F.lit(""))
    rank = F.lit(0) if rank is None else rank
    rows = documents.select(
        "doc_id", rank.alias("rank"), F.explode(F.array(content)).alias("content")
    )
    rows = with_column_once(rows, "hash", content_hash(F.col("content")))
    duplicate_hashes = stage_lookup(
        rows.groupBy("hash").count().filter(F.col("count") > 1)
    )

    sort_key = F.struct(
        "rank",
        doc_id_sort_key().alias("order"),
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    rows = stage(
        salted_join(rows, duplicate_hashes, "hash", "left").select(
            sort_key.alias("claim"),
            "hash",
            F.when(F.isnotnull("count"), F.col("content")).alias("content"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )
    candidates = rows.filter(F.isnotnull("content"))
    groups = candidates.groupBy("hash", "content").agg(
        F.min("claim").alias("best"), F.count("*").alias("group_size")
    )
    groups = stage(groups.withColumnRenamed("content", "group_content"))
    matched = salted_join(candidates, groups, "hash").filter(
        F.col("content") == F.col("group_content")
    )
    singletons = rows.filter(F.isnull("content")).withColumns(
        {"best": F.col("claim"), "group_size": F.lit(1)}
    )
    return _select_dedup_results(matched).unionByName(_select_dedup_results(singletons))


def _select_dedup_results(rows: DataFrame) -> DataFrame:
    is_kept = F.col("claim.row") == F.col("best.row")
    keep_id = F.col("best.doc_id").alias("keep_id")
    return rows.select(
        "claim.doc_id", keep_id, "group_size", is_kept.alias("kept"), "text_sha256"
    )
