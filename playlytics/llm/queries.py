"""Queries that run the corpus operators on a snapshot with production settings, plus reference SQL where possible.

A snapshot is a folder containing a Parquet file or folder ``<name>.parquet`` for each table.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.bpe import BpeCodec
from playlytics.llm.decontamination import find_contamination
from playlytics.llm.exact_dedup import exact_duplicates
from playlytics.llm.line_dedup import dedup_lines
from playlytics.llm.near_dedup import near_duplicates
from playlytics.llm.quality import QualityModel, fit_quality_model
from playlytics.llm.substring_dedup import remove_repeated_passages
from playlytics.llm.toxicity import fit_toxicity_model
from playlytics.llm.url_filter import Rule, host_and_path, classify_urls
from playlytics.operators.skew import salted_join

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on the ``quality`` labels, holding out one of five folds."""
    return fit_quality_model(
        documents,
        labels.filter(~_in_fold(5, 0)).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BpeCodec.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels is held out for evaluation."""
    documents = table(spark, folder, "documents")
    model = train_quality_model(documents, table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are within three edits of an earlier line in the corpus."""
    deduped = dedup_lines(table(spark, folder, "documents")).select(
        "doc_id", "deduped.*"
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("bigint").alias("n_removed"),
        "removed",
        "text",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, marking the longest in each group as kept."""
    text = F.coalesce("text", F.lit(""))
    normalised_text = F.regexp_replace(text, r"[\x20\x09-\x0D]", "")
    return exact_duplicates(
        table(spark, folder, "documents"), normalised_text, rank=-F.length(text)
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's reputation.

    The last number in a page's path is its document id. A page counts against its host if that
    document is labelled as low quality or toxic.
    """
    pages = table(spark, folder, "pages")
    page_doc_id = F.regexp_extract(host_and_path("url")[1], r"/(\d+)\D*\z", 1).try_cast(
        "bigint"
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        table(spark, folder, "labels").groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    )
    return classify_urls(
        pages,
        salted_join(pages.select("url", page_doc_id.alias("doc_id")), labels, "doc_id"),
        URL_RULES,
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS MATERIALIZED (
    SELECT is_item, id, line, len(words) AS n_words, unnest(words) AS word,
           unnest(range(greatest(len(words), 1))) AS place
    FROM texts
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words WHERE n_words > 0
), phrases AS (
    SELECT id::VARCHAR AS item, run FROM ahead WHERE is_item AND (place = 0 OR len(run) = 10)
), runs AS (
    SELECT line, place, run[:size] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS size FROM phrases) ON size <= len(run) WHERE NOT is_item
), occurrences AS (
    SELECT line, item, unnest(range(place, place + len(run))) AS hit FROM runs JOIN phrases USING (run)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (FROM words WHERE NOT is_item AND place = 0) LEFT JOIN occurrences USING (line)
GROUP BY line, id, n_words
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining text."""
    deduped = remove_repeated_passages(table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, line, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, coalesce(place + 13 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id, false) AS repeats
    FROM windows
), covered AS (
    SELECT line, place, word,
           bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id, line FROM texts) LEFT JOIN covered USING (line)
GROUP BY line, doc_id
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences. A third of the labels is held out."""
    documents = table(spark, folder, "documents")
    is_held_out = _in_fold(3, 1)
    train_labels = (
        table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    assessment = fit_toxicity_model(documents, train_labels).assess()
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), assessment.alias("found")
    )
    predicted = (F.col("found.score") >= MIN_TOXICITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "found.score", predicted, "found.sentences"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have an edit similarity of at least 0.8."""
    return near_duplicates(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the token ids and the decoded text."""
    tokenized = table(spark, folder, "documents").select(
        "doc_id", load_tokenizer(spark).round_trip().alias("both")
    )
    return tokenized.select(
        "doc_id",
        (F.length("both.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
