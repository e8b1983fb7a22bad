"""Test the pipeline end to end on a snapshot with one synthetic case per stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlytics.llm.common import stage
from tests.llm.corpora import make_documents, random_prose, random_words

FOOTER = "All rights reserved by the publisher, 2019."


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    clean_texts = {
        doc_id: random_prose(rng, rng.randint(3, 40)) for doc_id in range(60)
    }
    low_quality_texts = {
        doc_id: "!! ".join(random_words(rng, 50 + doc_id)).upper()
        for doc_id in range(60, 75)
    }
    return (
        clean_texts
        | low_quality_texts
        | {100 + i: random_prose(rng, 30) for i in range(5)}
    )


def test_each_stage_processes_previous_stage_output(
    spark, texts, tmp_path, monkeypatch
):
    rows = [(doc_id, text) for doc_id, text in texts.items() if doc_id < 100]
    rows += [
        (80, None),
        (81, ""),
        (82, texts[1]),
        (2, texts[2]),
        (None, texts[3]),
        (83, texts[104]),
    ]
    rows += [
        (100, f"{texts[100]}\n{FOOTER}"),
        (101, f"{texts[101]}\n{FOOTER.replace('19', '20')}"),
    ]
    rows += [
        (102, texts[102]),
        (103, f"{texts[102]} Rasi nola."),
        (104, f"{texts[103]} {texts[104]} Rasi nola."),
    ]
    input_df = make_documents(spark, rows).withColumns(
        {"n_chars": F.length("text"), "deduped": F.lit(1)}
    )
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(75)]
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, texts[104])], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    stage_outputs = []

    def stage_spy(df):
        staged_df = stage(df)
        stage_outputs.append((staged_df.dtypes, staged_df.collect()))
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [dtypes for dtypes, _ in stage_outputs[:-1]] == [input_df.dtypes] * 4
    edge_case_ids = [
        sorted(row.doc_id or 0 for row in stage_rows if row.doc_id not in range(60))
        for _, stage_rows in stage_outputs
    ]
    assert edge_case_ids == [
        [0, 82, 83, 100, 101, 102, 103, 104],
        [83, 100, 101, 102, 103, 104],
        [83, 100, 101, 102, 104],
        [100, 101, 102, 104],
        [100, 101, 102, 104],
    ]
    changed_texts = {100: f"{texts[100]}\n{FOOTER}", 104: f"{texts[103]} . Rasi nola."}
    for row in stage_outputs[3][1]:
        assert (row.text, row.n_chars, row.deduped) == (
            (texts | changed_texts)[row.doc_id],
            len(row.text),
            1,
        )
    assert len(tokenized_rows) == 64
    assert all(
        len(row.token_ids) == 4 * row.n_tokens == 4 * len(row.decoded.split(" "))
        for row in tokenized_rows
    )
