"""Modularity-based community detection for weighted graphs.

Nodes first move to the neighbouring community with the highest modularity gain, as in the Louvain
method (Blondel et al., 2008). Communities that become disconnected are split into their connected
components. Neighbouring communities are then merged until modularity stops improving enough.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.frames import broadcast_if_small, union_all, total
from playlytics.operators.graphs import symmetrize_edges, connected_components, relabel
from playlytics.operators.ranking import with_row_number
from playlytics.operators.skew import find_hot_keys, salted_join, salted_joins
from playlytics.workspace import materialize, materialize_with, release

# Skip one in N nodes on each pass. Moving all nodes at once would make neighbours oscillate indefinitely.
_SKIP_MOVE_ONE_IN = 4

# Local moving stops once the moved nodes account for less than this fraction of the total weight.
_CONVERGENCE_THRESHOLD = 0.05

_log = logging.getLogger(__name__)


def find_communities(
    edges: DataFrame, min_gain: float = 0.001, max_moving_passes: int = 8
) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and ``community``, labelled by its smallest member.

    Edges are treated as undirected and the result is deterministic. Every community is connected,
    and merging any two raises modularity by at most ``min_gain``. The outcome of the local moving
    phase is logged, as a warning if it reaches ``max_moving_passes`` without converging.
    """
    undirected_edges = materialize(
        symmetrize_edges(edges.filter(F.col("source") != F.col("target")))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    # Run the passes on integer IDs that preserve the sort order of the node names.
    degrees = undirected_edges.groupBy(F.col("source").alias("name")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = with_row_number(degrees, ["name"], "node")
    node_count, total_volume = nodes.agg(
        F.count("*"), F.sum("degree").cast("double")
    ).first()
    if not node_count:
        return nodes.select("name", "degree", "name").toDF(
            "node", "degree", "community"
        )
    lookups = (nodes.toDF("source", "degree", "from"), "source"), (
        nodes.drop("degree").toDF("target", "to"),
        "target",
    )
    indexed_edges = salted_joins(undirected_edges, *lookups).select(
        "from", "degree", "to", "weight"
    )
    indexed_edges = materialize(
        indexed_edges.toDF("source", "degree", "target", "weight")
    )
    release(undirected_edges)

    membership = _move_nodes(
        indexed_edges, nodes.drop("name"), node_count, total_volume, max_moving_passes
    )
    membership = _split_disconnected(indexed_edges, membership)
    membership = _merge_communities(indexed_edges, membership, total_volume, min_gain)
    named = membership.join(nodes.drop("degree"), "node")
    labelled = salted_join(
        named, named.groupBy("community").agg(F.min("name").alias("label")), "community"
    )
    return labelled.select("name", "degree", "label").toDF(
        "node", "degree", "community"
    )


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    node_count: int,
    total_volume: float,
    max_passes: int,
) -> DataFrame:
    edges = edges.withColumnRenamed("source", "node")
    hot_keys = find_hot_keys(edges, "target")
    membership = nodes.withColumn("community", F.col("node"))
    for iteration in range(max_passes):
        current = salted_join(membership, _community_volumes(membership), "community")
        neighbours = current.select(
            F.col("node").alias("target"), "community", "volume"
        )
        neighbour_edges = salted_join(
            edges, broadcast_if_small(neighbours, node_count), "target", hot=hot_keys
        )
        candidates = (
            union_all(neighbour_edges, current.withColumn("is_home", F.lit(True)))
            .groupBy("node", "degree", "community", "volume")
            .agg(
                total("weight").alias("weight"),
                (F.count("is_home") > 0).alias("is_home"),
            )
        )
        volume_without_node = F.col("volume") - F.when(
            F.col("is_home"), F.col("degree")
        ).otherwise(0)
        gain = F.col("weight") - F.col("degree") / total_volume * volume_without_node
        skip_move = F.pmod(F.xxhash64("node", F.lit(iteration)), _SKIP_MOVE_ONE_IN) == 0
        best = F.max_by(
            F.struct("community", "is_home"), F.struct(gain, "is_home", "community")
        )
        moves = (
            candidates.filter(F.col("is_home") | ~skip_move)
            .groupBy("node", "degree")
            .agg(best.alias("choice"))
        )
        next_membership, moved = materialize_with(
            moves.select("node", "degree", "choice.*"),
            volume=total(F.when(~F.col("is_home"), F.col("degree"))),
        )
        release(membership)
        membership = next_membership
        if moved["volume"] < _CONVERGENCE_THRESHOLD * total_volume:
            _log.info(
                "Nodes settled after %d passes, the last moving %.1f%%",
                iteration + 1,
                100 * moved["volume"] / total_volume,
            )
            return membership
    _log.warning(
        "Nodes were still moving between communities after %d passes", max_passes
    )
    return membership


def _split_disconnected(edges: DataFrame, membership: DataFrame) -> DataFrame:
    labels = membership.select("node", "community")
    unique_edges = edges.filter(F.col("source") < F.col("target"))
    endpoints = unique_edges.withColumns(
        {"near": F.col("source"), "far": F.col("target")}
    )
    internal_edges = relabel(endpoints, ["near", "far"], labels).filter(
        F.col("near") == F.col("far")
    )
    internal_edges = materialize(internal_edges.select("source", "target"))
    components = connected_components(internal_edges)
    result = materialize(
        relabel(
            membership.select("node", "degree", F.col("node").alias("community")),
            "community",
            components,
        )
    )
    release(internal_edges, components, membership)
    return result


def _merge_communities(
    edges: DataFrame, membership: DataFrame, total_volume: float, min_gain: float
) -> DataFrame:
    """Merge each community into its highest-gain neighbour, if that neighbour is larger and not itself merging.

    Each pass releases its input DataFrames, including ``edges`` and ``membership``.
    """
    labels = membership.select("node", "community")
    while True:
        contracted = materialize(
            relabel(edges, ["source", "target"], labels)
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        release(edges, labels)
        edges = contracted
        volumes = _community_volumes(membership)
        edges_with_volumes = salted_joins(
            edges,
            (volumes.toDF("source", "near"), "source"),
            (volumes.toDF("target", "far"), "target"),
        )
        gain = 2 * (
            F.col("weight") / total_volume
            - (F.col("near") / total_volume) * (F.col("far") / total_volume)
        )
        source_key, target_key = (
            F.struct(
                F.col(volume_col).alias("volume"),
                F.col(endpoint_col).alias("community"),
            )
            for volume_col, endpoint_col in (("near", "source"), ("far", "target"))
        )
        best = F.max(
            F.struct(
                gain.alias("gain"),
                target_key.alias("far"),
                (source_key < target_key).alias("upward"),
            )
        )
        candidates, stats = materialize_with(
            edges_with_volumes.groupBy("source")
            .agg(best.alias("best"))
            .filter(F.col("best.upward") & (F.col("best.gain") > 0))
            .select("source", F.col("best.far.community").alias("target"), "best.gain"),
            worthwhile=F.count_if(F.col("gain") > min_gain),
        )
        if not stats["worthwhile"]:
            release(edges, candidates)
            return membership
        merge_sources = candidates.select(F.col("source").alias("target"))
        labels = materialize(
            salted_join(candidates, merge_sources, "target", "left_anti").select(
                "source", "target"
            )
        )
        previous_membership = membership
        membership = materialize(relabel(membership, "community", labels))
        release(previous_membership, candidates)


def _community_volumes(membership: DataFrame) -> DataFrame:
    return membership.groupBy("community").agg(F.sum("degree").alias("volume"))
