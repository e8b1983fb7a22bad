"""Test the multiple-instance learning toxicity model with synthetic insults."""

import random
import string

import pytest

from playlytics.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpora import make_documents, apply_random_edits, random_prose

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ("zorkhead", "Blixwit", "“quagnose”")


def assess_texts(spark, model, texts) -> list:
    return [
        row[1]
        for row in sorted(
            make_documents(spark, enumerate(texts))
            .select("doc_id", model.assess())
            .collect()
        )
    ]


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = random.Random(0)
    labels = [int(i % 5 == 0) for i in range(400)]
    target_sentences = [
        f"{random_prose(rng, 1)[:-1]} {rng.choice(INSULTS) * label}".strip()
        for label in labels
    ]
    texts = [
        f"{random_prose(rng, rng.randint(1, 9))} {target}! {random_prose(rng, 2)}"
        for target in target_sentences
    ]
    rows = [
        *enumerate(texts),
        (None, "zorkhead"),
        (900, None),
        (901, "..."),
        (5, texts[5]),
    ]
    train_labels = [
        *enumerate(labels[:300]),
        (None, 0),
        (900, 1),
        (901, 1),
        (7, None),
        (8, 3),
        (5, 1),
    ]
    model = fit_toxicity_model(
        make_documents(spark, rows), spark.createDataFrame(train_labels, LABELS_SCHEMA)
    )

    results = assess_texts(spark, model, texts[300:])
    assert [int(result.score >= 0.7) for result in results] == labels[300:]
    expected_sentences = [
        [target] * label for target, label in zip(target_sentences[300:], labels[300:])
    ]
    assert [
        [sentence.text for sentence in result.sentences] for result in results
    ] == expected_sentences

    long_text = random_prose(rng, 1000)
    clean, toxic, *no_word_results = assess_texts(
        spark, model, [long_text, f"{long_text} ZORKHEADS", None, "", "?!"]
    )
    assert clean.score < 0.7 < toxic.score and [
        sentence.number for sentence in toxic.sentences
    ] == [1000]
    assert [tuple(result) for result in no_word_results] == [(0, [])] * 3


def generate_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def fit_beside_insults(spark, rng, long_toxic_docs: list[list[str]]) -> ToxicityModel:
    """Fit a model on 300 short texts (20% containing an insult) plus the given long toxic documents."""
    labels = [int(i % 5 == 0) for i in range(300)]
    texts = [
        f"{random_prose(rng, 3)} {INSULTS[i % 3] * label}"
        for i, label in enumerate(labels)
    ]
    texts += [
        ". ".join(
            " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
        )
        for words in long_toxic_docs
    ]
    labels_df = spark.createDataFrame(
        list(enumerate(labels + [1] * len(long_toxic_docs))), LABELS_SCHEMA
    )
    return fit_toxicity_model(make_documents(spark, enumerate(texts)), labels_df)


def test_near_duplicate_long_texts_count_once_and_do_not_mask_insults(spark):
    rng = random.Random(1)
    base_words = generate_rare_words(rng, 1500)
    model = fit_beside_insults(
        spark,
        rng,
        [
            [*apply_random_edits(rng, base_words, 5, base_words), INSULTS[0]]
            for _ in range(300)
        ],
    )
    results = assess_texts(
        spark, model, [*INSULTS, random_prose(rng, 5), " ".join(base_words)]
    )
    assert [result.score >= 0.7 for result in results] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_many_strong_features_do_not_displace_weaker_features(spark):
    rng = random.Random(2)
    rare_words = generate_rare_words(rng, 6000)
    model = fit_beside_insults(
        spark, rng, [rng.sample(rare_words, len(rare_words)) for _ in range(25)]
    )
    results = assess_texts(spark, model, [*INSULTS, random_prose(rng, 5)])
    assert [result.score >= 0.7 for result in results] == [True, True, True, False]


def test_sentence_scores_combine_by_noisy_or(spark):
    (result,) = assess_texts(
        spark,
        ToxicityModel({"zork": 30.0}, -30.0),
        ["Zork. Fine? A zork, a zork\n\nzork"],
    )
    assert result.score == pytest.approx(1 - 0.5**3)
    assert [(sentence.number, sentence.text) for sentence in result.sentences] == [
        (0, "Zork"),
        (2, "A zork, a zork"),
        (4, "zork"),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)], [(0, 0), (1, 1)]])
def test_scores_are_zero_without_non_empty_toxic_examples(spark, labels):
    model = fit_toxicity_model(
        make_documents(spark, [(0, "Fine."), (1, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert [
        result.score for result in assess_texts(spark, model, ["zorkhead", None])
    ] == [0, 0]
