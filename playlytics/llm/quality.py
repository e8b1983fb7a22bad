"""Document quality classification using regularised quadratic discriminant analysis on text statistics.

See Friedman, "Regularized discriminant analysis", JASA 1989.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import limit_arrow_batches, apply_text_kernel
from playlytics.llm.kernels.statistics import ClassDensity, posteriors, statistic_lists

# Keeps the covariance matrix invertible when a feature is constant across all examples.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Class densities for high- and low-quality texts, or ``None`` if there were no training examples."""

    densities: tuple[ClassDensity, ClassDensity] | None

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is high quality, using only its text and without a shuffle.

        Null, empty and blank texts score 0. A model with no training examples scores all other texts 0.5.
        """
        if self.densities is None:
            return F.when(F.rlike(text, F.lit(r"\S")), 0.5).otherwise(0.0)
        return apply_text_kernel(partial(posteriors, *self.densities), "double", text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.8,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all ``labels``: a ``doc_id`` and a ``label`` that is 1 for high quality and 0 for low.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its own
    diagonal by ``shrinkage``. Only features are shuffled, and only their moments are collected.

    Rows with a null id, any other label or no words are skipped. Duplicate labels count once, and a
    document with both labels counts in both classes. A class with no examples reuses the other class's
    density, so scores depend only on the priors. Other columns are ignored.
    """
    limit_arrow_batches(documents.sparkSession)
    counts, means, covariances = _class_moments(documents, labels)
    if not counts.any():
        return QualityModel(None)
    pooled_cov = np.average(covariances, axis=0, weights=counts)

    def build_density(label: int) -> ClassDensity:
        source_label = label if counts[label] else 1 - label
        blended_cov = (1 - pooling) * covariances[source_label] + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + _VARIANCE_FLOOR
        )
        return ClassDensity(
            (counts[label] + 1) / (counts.sum() + 2),
            means[source_label],
            np.linalg.cholesky(shrunk_cov),
        )

    return QualityModel((build_density(1), build_density(0)))


def _class_moments(
    documents: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the example count, feature means and covariance matrix for each label."""
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    features = documents.select(
        "doc_id",
        apply_text_kernel(statistic_lists, "array<double>", "text").alias("statistics"),
    )
    cells = (
        features.join(valid_labels, "doc_id")
        .select("label", "statistics", F.posexplode("statistics").alias("row", "x"))
        .select("label", "row", "x", F.posexplode("statistics").alias("column", "y"))
        .groupBy("label", "row", "column")
        .agg(F.count("*"), F.avg("x"), F.covar_pop("x", "y"))
        .collect()
    )
    num_features = 1 + max((cell.row for cell in cells), default=0)
    counts = np.zeros(2)
    means = np.zeros((2, num_features))
    covariances = np.zeros((2, num_features, num_features))
    for label, row, column, count, mean, covariance in cells:
        counts[label], means[label, row], covariances[label, row, column] = (
            count,
            mean,
            covariance,
        )
    return counts, means, covariances
