"""Test the discriminant analysis quality classifier on synthetic prose and low-quality text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playlytics.llm.kernels.statistics import compute_text_statistics
from playlytics.llm.quality import fit_quality_model
from tests.llm.corpora import make_documents, random_prose, random_words

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labeled_example(rng: random.Random, index: int) -> tuple[str, int]:
    words = random_words(rng, rng.randint(40, 200))
    low_quality_texts = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(sorted(words[:3] * 30)),
    }
    return (
        (low_quality_texts[index % 9], 0)
        if index % 9 in low_quality_texts
        else (random_prose(rng, rng.randint(2, 30)), 1)
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        row[1]
        for row in sorted(
            make_documents(spark, enumerate(texts))
            .select("doc_id", model.score())
            .collect()
        )
    ]


def test_classifies_held_out_texts_despite_dirty_training_data(spark):
    rng = random.Random(0)
    texts, true_labels = zip(*[make_labeled_example(rng, i) for i in range(300)])
    rows = [
        *enumerate(texts[:200]),
        (None, "No id."),
        (900, None),
        (901, ""),
        (5, texts[5]),
    ]
    train_labels = [
        *enumerate(true_labels[:200]),
        (None, 1),
        (900, 1),
        (901, 0),
        (7, None),
        (8, 5),
        (4, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        make_documents(spark, rows), spark.createDataFrame(train_labels, LABELS_SCHEMA)
    )
    assert [
        int(score >= 0.3) for score in score_texts(spark, model, texts[200:])
    ] == list(true_labels[200:])
    *empty_text_scores, long_spam_score = score_texts(
        spark, model, [None, "", " \n", random_prose(rng, 50) + " BUY!!" * 300_000]
    )
    assert empty_text_scores == [0, 0, 0] and long_spam_score < 0.01


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(1, 9)) for _ in range(90)]
    labels = np.arange(90) % 3 // 2
    labels_df = spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA)
    model = fit_quality_model(
        make_documents(spark, enumerate(texts)), labels_df, pooling=0.25, shrinkage=0.2
    )

    features, _ = compute_text_statistics(pa.array(texts))
    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]

    def compute_weighted_density(label: int) -> np.ndarray:
        blended = (
            0.75 * class_covariances[label]
            + 0.25 * (2 * class_covariances[0] + class_covariances[1]) / 3
        )
        covariance = 0.8 * blended + np.diag(0.2 * np.diag(blended) + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    assert score_texts(spark, model, texts) == pytest.approx(
        compute_weighted_density(1)
        / (compute_weighted_density(0) + compute_weighted_density(1))
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1)], 2 / 3)])
def test_falls_back_to_priors_when_a_class_is_missing(spark, labels, expected):
    model = fit_quality_model(
        make_documents(spark, [(0, "Some words.")]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert score_texts(spark, model, ["Any text at all", None]) == pytest.approx(
        [expected, 0]
    )
