"""Word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = r"[ \t\n\x0b\f\r]+"


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each word, splitting on ASCII whitespace and preserving case and punctuation."""
    return (
        df.select(F.explode(F.split(column, _ASCII_WHITE_SPACE)).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
