"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the previous stage's output and the snapshot directory. All stages but
the last preserve their input columns, regardless of column names. Null, empty and duplicate rows
are handled as described in each operator's docstring, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.common import unused_column_name, stage
from playlytics.llm.decontamination import find_contamination, remove_spans
from playlytics.llm.line_dedup import dedup_lines
from playlytics.llm.near_dedup import drop_near_duplicates
from playlytics.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    table,
    load_tokenizer,
)
from playlytics.workspace import promote_to_parent_scope, release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Documents with no words are dropped."""
    return docs.filter(
        train_quality_model(docs, table(spark, sf_dir, "labels")).score() >= MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Documents with no remaining lines are dropped."""
    temp_col = unused_column_name(docs, "deduped")
    deduped = F.col(temp_col)
    return _apply_trimmed_text(
        dedup_lines(docs, into=temp_col),
        F.size(deduped["removed"]) > 0,
        deduped["text"],
    ).drop(temp_col)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that match the benchmark. Fully contaminated documents are dropped."""
    temp_col = unused_column_name(docs, "contamination")
    matches = F.col(temp_col)
    annotated_df = find_contamination(
        docs, table(spark, sf_dir, "benchmark"), into=temp_col
    )
    trimmed_text = F.when(
        matches["n_hit"] < matches["n_words"], remove_spans("text", matches["spans"])
    )
    return _apply_trimmed_text(annotated_df, matches["n_hit"] > 0, trimmed_text).drop(
        temp_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, packed ``token_ids`` and round-trip ``decoded`` text."""
    tokens_df = docs.select("doc_id", load_tokenizer(spark).round_trip().alias("both"))
    return tokens_df.select(
        "doc_id",
        (F.length("both.token_ids") / 4).cast("bigint").alias("n_tokens"),
        "both.*",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a snapshot's documents.

    Each stage's output is written as Parquet to the shared directory and read back. The stage's
    intermediate data and the previous stage's output are then deleted.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with scratch_scope():
            previous_docs, docs = docs, promote_to_parent_scope(
                stage(stage_fn(spark, docs, sf_dir))
            )
        release(previous_docs)
    return docs


def _apply_trimmed_text(
    docs: DataFrame, is_trimmed: Column, trimmed_text: Column
) -> DataFrame:
    """Update ``text`` and, if present, ``n_chars`` for trimmed documents, dropping those left blank."""
    temp_col = unused_column_name(docs, "rest")
    text_array = F.when(~is_trimmed, F.array("text")).otherwise(
        F.filter(F.array(trimmed_text), lambda text: text.rlike(r"\S"))
    )
    updates = {"text": F.col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_trimmed, length).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(temp_col, F.explode(text_array))
        .withColumns(updates)
        .drop(temp_col)
    )
