"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its cue words, and a document's is the noisy-OR of its
sentence probabilities (Maron and Lozano-Pérez, 1998). Document-level labels are therefore enough to
learn which sentences are toxic, and a single toxic sentence is not diluted in a long document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import (
    let,
    limit_arrow_batches,
    apply_text_kernel,
    readable,
    stage,
    stage_with_aggregates,
)
from playlytics.llm.kernels.sentences import (
    SENTENCE_ENDS,
    STEM_LENGTHS,
    assess,
    bags,
    distinct_terms,
    fit_noisy_or,
)
from playlytics.llm.near_dedup import near_duplicates
from playlytics.session import shuffle_partitions
from playlytics.workspace import release

_BAG_SCHEMA = "size bigint, sentence array<bigint>, cue array<bigint>"
_PREDICTION_SCHEMA = "score double, sentences array<struct<number int, score double>>"

# Critical values of the likelihood-ratio statistic at p = 1e-3 and p = 1e-6.
_MIN_EVIDENCE, _CLEAR_EVIDENCE = 10.83, 23.93

# Minimum ratio of a cue's frequency in toxic examples to its frequency in clean ones.
_MIN_LIFT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Per-cue ``weights`` added to a sentence's baseline log-odds, ``bias``. A cue ending in a hyphen is a stem."""

    weights: dict[str, float]
    bias: float

    def assess(
        self, text: Column | str = "text", sentence_threshold: float = 0.5
    ) -> Column:
        """Return a struct of the document ``score`` and its flagged ``sentences`` (``number``, ``score``, ``text``).

        Sentences are split on ``.``, ``!``, ``?`` and line feeds. Null texts and texts with no words score 0.
        No shuffle is required.
        """

        def add_sentence_text(prediction: Column) -> Column:
            def enrich_sentences(sentence_texts: Column) -> Column:
                return F.transform(
                    prediction["sentences"],
                    lambda s: s.withField("text", F.trim(sentence_texts[s["number"]])),
                )

            flagged_text = F.when(F.size(prediction["sentences"]) > 0, readable(text))
            return prediction.withField(
                "sentences",
                let(F.split(flagged_text, f"[{SENTENCE_ENDS}]"), enrich_sentences),
            )

        return let(
            apply_text_kernel(
                partial(assess, self.weights, self.bias, sentence_threshold),
                _PREDICTION_SCHEMA,
                text,
            ),
            add_sentence_text,
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit the model on ``labels``: a ``doc_id`` and a ``label`` that is 1 for toxic and 0 for clean.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Spark selects all words and
    stems significantly associated with toxic examples and encodes each example as its cue positions;
    the weights are fitted on those features. ``penalty`` is the L1 regularisation strength for a cue at
    the significance threshold, and decreases as the evidence grows.

    Rows with a null id, any other label or no words are skipped. Each cluster of exact and near
    duplicates has a total sample weight of 1 per label, split among its texts. If there are no toxic
    examples, every text scores 0. Other columns are ignored.
    """
    limit_arrow_batches(documents.sparkSession)
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_examples)
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("label", "text")
    )
    texts = texts.distinct().repartition(shuffle_partitions(documents.sparkSession))
    texts = stage(texts.withColumn("doc_id", F.monotonically_increasing_id()))
    sample_weights, class_totals = stage_with_aggregates(
        _weight_by_cluster(texts),
        toxic=_weighted_label_count(1),
        clean=_weighted_label_count(0),
    )
    examples = texts.join(F.broadcast(sample_weights.drop("label")), "doc_id")
    cues = (
        _select_cues(examples, class_totals["toxic"], class_totals["clean"])
        if class_totals["toxic"] and class_totals["clean"]
        else {}
    )
    terms = list(cues)
    features = examples.select(
        "label",
        "share",
        apply_text_kernel(partial(bags, terms), _BAG_SCHEMA, "text").alias("bag"),
    )
    features = features.select(
        "label", "share", "bag.*", F.xxhash64("label", "share", "bag").alias("order")
    )
    training_data = features.filter(F.col("size") > 0).toArrow().sort_by("order")
    release(texts, sample_weights)
    if not np.any(training_data["label"]):
        return ToxicityModel({}, -np.inf)
    evidence = np.array(list(cues.values()))
    weights, bias = fit_noisy_or(
        training_data, penalty * _MIN_EVIDENCE / evidence, evidence >= _CLEAR_EVIDENCE
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
    )


def _weight_by_cluster(texts: DataFrame) -> DataFrame:
    """Return each text's ``doc_id``, ``label`` and sample weight (``share``), which sums to 1 per cluster and label."""
    members = near_duplicates(texts).join(texts.select("doc_id", "label"), "doc_id")
    cluster_weights = members.groupBy("class_id", "label").agg(
        (1 / F.count("*")).alias("share")
    )
    return members.join(F.broadcast(cluster_weights), ["class_id", "label"]).select(
        "doc_id", "label", "share"
    )


def _weighted_label_count(label: int) -> Column:
    """Sum the sample weights for ``label``, rounded so the result does not depend on summation order."""
    return F.round(
        F.sum(F.when(F.col("label") == label, F.col("share")).otherwise(0)), 6
    )


def _select_cues(
    examples: DataFrame, toxic_total: float, clean_total: float
) -> dict[str, float]:
    """Return the terms associated with toxic examples, each mapped to its Dunning log-likelihood ratio."""
    example_terms = examples.select(
        "label",
        "share",
        apply_text_kernel(distinct_terms, "array<string>", "text").alias("terms"),
    )
    by_term = example_terms.select(
        "label", "share", F.explode("terms").alias("term")
    ).groupBy("term")
    clean_text_count = F.count_if(F.col("label") == 0).alias("clean_texts")
    term_counts = by_term.agg(
        _weighted_label_count(1).alias("toxic"),
        _weighted_label_count(0).alias("clean"),
        clean_text_count,
    )

    def entropy(count_a: Column, count_b: Column) -> Column:
        counts = count_a + count_b, count_a, count_b
        total_xlogx, *class_xlogx = [
            F.when(count > 0, count * F.log(count)).otherwise(0) for count in counts
        ]
        return total_xlogx - sum(class_xlogx)

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    conditional_entropy = entropy(toxic_count, clean_count) + entropy(
        toxic_total - toxic_count, clean_total - clean_count
    )
    evidence = 2 * (
        entropy(F.lit(toxic_total), F.lit(clean_total)) - conditional_entropy
    )
    candidates = term_counts.filter(
        (toxic_count / toxic_total >= _MIN_LIFT * clean_count / clean_total)
        & (evidence >= _MIN_EVIDENCE)
    )
    candidates = stage(
        candidates.select("term", "clean_texts", evidence.alias("evidence"))
    )
    cues = (
        candidates.join(_find_redundant_terms(candidates), "term", "left_anti")
        .toArrow()
        .sort_by("term")
    )
    release(candidates)
    return dict(zip(cues["term"].to_pylist(), cues["evidence"].to_pylist()))


def _find_redundant_terms(cues: DataFrame) -> DataFrame:
    """Return each ``term`` with a shorter stem in ``cues`` that matches no additional clean texts.

    The stem is preferred because it also covers unseen word forms.
    """
    word = F.substring_index("term", "-", 1)
    stems = F.array(
        *[F.concat(F.substring(word, 1, length), F.lit("-")) for length in STEM_LENGTHS]
    )
    term_stems = cues.withColumn("stem", F.explode(stems)).filter(
        F.col("stem") != F.col("term")
    )
    stem_lookup = cues.select(F.col("term").alias("stem"), "clean_texts")
    return term_stems.join(stem_lookup, ["stem", "clean_texts"], "left_semi").select(
        "term"
    )
