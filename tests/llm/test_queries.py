"""Test the corpus queries and pipeline on realistic and empty snapshots."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlytics.llm import queries
from tests.comparison import assert_matches_sql, open_database


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "benchmark_overlap", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_matches_sql(query(spark, sample), open_database(sample), statement)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, query, label
):
    labels_df = queries.table(spark, sample, "labels")
    scored_df = query(spark, sample)
    joined_df = scored_df.join(labels_df, "doc_id")
    assert (
        joined_df.filter("held_out")
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .first()[0]
        > 0.96
    )

    flipped_df = joined_df.withColumn(
        label, F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.select(*labels_df.columns).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    scores_before, scores_after = [
        dict(df.select("doc_id", "score").collect())
        for df in (scored_df, query(spark, str(tmp_path)))
    ]
    assert scores_after == pytest.approx(scores_before)


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for name in ("documents", "labels", "pages", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    all_queries = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.exact_copies,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.near_copies,
        queries.token_round_trip,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark.newSession(), str(tmp_path)).collect(),
                all_queries,
            )
        )
