"""Taste model persistence: a single table of factors with string keys, plus the training settings."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from playlytics.operators.taste import ModelSettings, TasteModel
from playlytics.sources.tables import ParquetTable


def save_model(model: TasteModel, path: str) -> None:
    """Overwrite the model at ``path``. Settings are stored as column metadata to stay in sync with the factors."""
    factors_with_metadata = model.factors.withMetadata(
        "factors", {"settings": json.dumps(asdict(model.settings))}
    )
    ParquetTable(factors_with_metadata.sparkSession, path).replace(
        factors_with_metadata
    )


def load_model(spark: SparkSession, path: str) -> TasteModel:
    """Load the model stored at ``path``."""
    factors = spark.read.parquet(path)
    return TasteModel(
        factors,
        ModelSettings(**json.loads(factors.schema["factors"].metadata["settings"])),
    )
