"""Near-duplicate document detection with Order MinHash, which approximates edit similarity rather than set overlap.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import (
    content_hash,
    doc_id_sort_key,
    limit_arrow_batches,
    apply_text_kernel,
    readable,
    unused_column_name,
    stage,
    stage_with_count,
    stage_lookup,
    stage_with_aggregates,
)
from playlytics.llm.kernels.order_minhash import align, link_strays, signatures
from playlytics.operators.frames import broadcast_if_small, total
from playlytics.operators.graphs import connected_components, relabel
from playlytics.operators.skew import salted_join, salted_joins
from playlytics.session import shuffle_partitions
from playlytics.workspace import release

# Shorter texts count as this many bytes, which bounds a block's row count as well as its size.
_MIN_TEXT_BYTES = 2048


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as a sequence of lowercased shingles of ``shingle`` words; a shorter text is a
    single shingle. The ``similarity`` of two texts is 1 minus their edit distance divided by the longer
    one's length. Texts are compared if they match in any of ``bands`` bands of ``samples`` shingles, which
    by default gives 99.9% recall for pairs of long texts at the threshold. Large candidate groups are
    split into blocks of ``block_bytes``.
    """

    similarity: float = 0.8
    shingle: int = 5
    bands: int = 32
    samples: int = 4
    block_bytes: int = 2 << 20

    @property
    def edit_share(self) -> float:
        """The fraction of shingles that may differ, plus an epsilon so rounding never drops a pair at the threshold."""
        return 1 - self.similarity + 1e-12


def near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``class_id``, ``class_size`` and ``kept`` flag.

    A cluster is a connected component of the near-duplicate graph, and its ``class_id`` is its smallest
    document id. Null, empty and blank texts form one cluster. Null ids sort last, and exactly one row
    per cluster is kept, even if rows are identical. Other columns are ignored.
    """
    return _cluster_documents(documents, settings).drop("content")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the row that ``near_duplicates`` keeps for each cluster, with all its columns."""
    duplicates = _cluster_documents(documents, settings).filter(F.col("class_size") > 1)
    removals, stats = stage_with_aggregates(
        duplicates.groupBy(F.struct("doc_id", "content").alias("document"))
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
        .drop("all_stay"),
        rows=F.count("*"),
        repeated=F.count_if("one_stays"),
    )
    key_col = unused_column_name(documents, "document")
    keep_one_col = unused_column_name(documents, "one_stays")
    lookup = broadcast_if_small(removals.toDF(key_col, keep_one_col), stats["rows"])
    flagged = documents.join(
        lookup,
        F.struct("doc_id", content_hash(readable()).alias("content")) == F.col(key_col),
        "left",
    )
    deduped = flagged.filter(F.isnull(keep_one_col))
    if stats["repeated"]:
        deduped = deduped.union(
            flagged.filter(F.col(keep_one_col)).dropDuplicates([key_col])
        )
    return deduped.drop(key_col, keep_one_col)


def _cluster_documents(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Assign each row to a cluster, first collapsing exact duplicates into one ``node`` so later steps skip them."""
    limit_arrow_batches(documents.sparkSession)
    compute_signatures = partial(
        signatures, settings.shingle, settings.bands, settings.samples
    )
    hashed_docs = documents.select(
        "doc_id", "text", F.explode(F.array(content_hash(readable()))).alias("content")
    )
    doc_signatures = hashed_docs.select(
        "doc_id",
        "content",
        apply_text_kernel(compute_signatures, "array<bigint>", "text").alias("keys"),
    )
    rows = stage(doc_signatures.withColumn("row", F.monotonically_increasing_id()))
    sort_key = F.struct(doc_id_sort_key().alias("order"), "content", "row", "doc_id")
    node_aggs = F.min(sort_key).alias("claim"), F.count("*").alias("copies")
    nodes = stage(
        rows.groupBy("content").agg(
            F.min("row").alias("node"), F.first("keys").alias("keys"), *node_aggs
        )
    )

    components = _find_components(nodes, hashed_docs, settings)
    labelled_nodes = (
        nodes.drop("keys")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cluster_aggs = F.min("claim").alias("best"), F.sum("copies").alias("size")
    clusters = stage_lookup(
        labelled_nodes.groupBy("component").agg(*cluster_aggs).filter(F.col("size") > 1)
    )
    cluster_by_content = stage_lookup(
        salted_join(labelled_nodes, clusters, "component").select(
            "content", "best", "size"
        )
    )
    is_singleton = F.isnull("size")
    return salted_join(rows.drop("keys"), cluster_by_content, "content", "left").select(
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (is_singleton | (F.col("row") == F.col("best.row"))).alias("kept"),
        "content",
    )


def _find_components(
    nodes: DataFrame, hashed_docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares an LSH bucket with another.

    Every near-duplicate pair within a bucket ends up in the same component. Each text is first aligned
    only with its bucket's pivot, which connects a cluster of near duplicates in linear time. Only the
    texts left unconnected are then compared with the rest.
    """
    entries = nodes.select("node", F.explode("keys").alias("key"))
    bucket_sizes = stage_lookup(
        entries.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    shared_entries = stage(salted_join(entries, bucket_sizes, "key"))
    # A cluster's most representative text is in its large bucket in every band, so it becomes the pivot of all of them.
    weights = stage_lookup(
        shared_entries.groupBy("node").agg(F.sum("size").alias("weight"))
    )
    pivot = F.max(F.struct("weight", "node"))["node"].alias("pivot")
    members = salted_join(
        shared_entries,
        stage_lookup(shared_entries.join(weights, "node").groupBy("key").agg(pivot)),
        "key",
    )

    candidate_nodes = stage_lookup(
        nodes.join(weights, "node").select("content", "node")
    )
    texts = (
        salted_join(hashed_docs, candidate_nodes, "content")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    texts = stage(
        texts.select(
            "node", readable().alias("text"), F.octet_length("text").alias("bytes")
        )
    )

    components = weights.select("node", F.col("node").alias("component"))
    components = _merge_components(
        components, _find_pivot_edges(members, texts, settings)
    )
    components = _merge_components(
        components, _find_missed_edges(members, components, texts, settings)
    )
    release(shared_entries, texts)
    return components


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    edges, edge_count = stage_with_count(edges)
    return (
        stage_lookup(relabel(components, "component", connected_components(edges)))
        if edge_count
        else components
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return an edge for each node and bucket pivot that meet the similarity threshold."""
    candidate_edges = stage(
        members.filter(F.col("node") != F.col("pivot"))
        .select("node", "pivot")
        .distinct()
    )
    node_texts = texts.select("node", "text")
    pairs = salted_joins(
        candidate_edges,
        (node_texts.toDF("pivot", "pivot_text"), "pivot"),
        (node_texts, "node"),
    )
    is_similar = apply_text_kernel(
        partial(align, settings.shingle, settings.edit_share),
        "boolean",
        "text",
        "pivot_text",
    )
    return pairs.filter(is_similar).select("node", "pivot").toDF("source", "target")


def _find_missed_edges(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return the edges between components that the pivot comparisons missed.

    Buckets whose pivots are connected form one candidate group (``family``), so a text is compared once
    rather than once per band. Members outside the pivots' component (``stray``) and those inside it are
    split into separate blocks, and each stray block is compared with every other block, one pair per task.
    Each task emits fewer edges than it has texts.
    """
    non_pivots = members.filter((F.col("size") > 2) & (F.col("node") != F.col("pivot")))
    group_members = salted_joins(
        non_pivots, (components, "node"), (components.toDF("pivot", "family"), "pivot")
    )
    group_members = group_members.select(
        "family",
        "node",
        "component",
        (F.col("component") != F.col("family")).alias("stray"),
    )
    group_members = stage(group_members.distinct().join(texts.drop("text"), "node"))
    is_unmatched = F.col("stray")
    block_fraction = F.greatest("bytes", F.lit(_MIN_TEXT_BYTES)) / settings.block_bytes
    block_counts = group_members.groupBy("family").agg(
        F.ceil(total(F.when(is_unmatched, block_fraction))).alias("stray_blocks"),
        F.greatest(
            F.ceil(total(F.when(~is_unmatched, block_fraction))), F.lit(1)
        ).alias("main_blocks"),
    )
    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("main_blocks")
    candidates = salted_join(
        group_members, stage_lookup(block_counts.filter(unmatched_blocks > 0)), "family"
    ).join(texts.drop("bytes"), "node")

    block_id = F.when(
        is_unmatched, F.pmod(F.xxhash64("node"), unmatched_blocks)
    ).otherwise(unmatched_blocks + F.pmod(F.xxhash64("node"), matched_blocks))
    other_block_ids = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
                unmatched_blocks
            )
            - 1,
        ),
        block_id,
    )
    block_pair_keys = F.transform(
        other_block_ids,
        lambda other_id: F.xxhash64(
            "family", F.least(block_id, other_id), F.greatest(block_id, other_id)
        ),
    )
    replicated = candidates.select(
        F.explode(block_pair_keys).alias("tile"), "component", "stray", "text"
    )
    find_edges = partial(link_strays, settings.shingle, settings.edit_share)
    by_block_pair = replicated.repartition(
        shuffle_partitions(texts.sparkSession), "tile"
    ).groupBy("tile")
    return by_block_pair.applyInArrow(
        lambda block_pair: find_edges(block_pair), "source bigint, target bigint"
    )
