"""Graph algorithms on edge lists with ``source``, ``target`` and, where needed, ``weight`` columns.

Each iteration is a join and an aggregation. Intermediate results go to shared storage to truncate lineage.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.frames import Keys, merge_counts, as_list, union_all
from playlytics.operators.skew import find_hot_keys, salted_join, salted_joins
from playlytics.workspace import materialize, materialize_with, release

_HOPS_PER_PLAN = 10

# Virtual nodes used by the random walks. Real nodes have non-negative ids.
_RESTART_NODE_ID = -1
_TELEPORT_NODE_ID = -2


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    endpoints = F.inline(F.array(F.struct("source", "target"), reversed_edge))
    return edges.select(endpoints, *edges.drop("source", "target").columns)


def relabel(df: DataFrame, columns: Keys, labels: DataFrame) -> DataFrame:
    """Map the values in ``columns`` through a two-column lookup table, leaving unmatched values unchanged."""
    names = as_list(columns)
    joined = salted_joins(
        df, *[(labels.toDF(name, f"_new_{name}"), name) for name in names], how="left"
    )
    return joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in names}
    ).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative node of its ``component``.

    Each pass uses a new seed and contracts every node into the neighbour with the lowest hash. This removes
    a constant fraction of the nodes, so even a long chain needs only a logarithmic number of passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges = edges.select("source", "target")
    mappings = []
    for seed in itertools.count():
        neighbourhoods = symmetrize_edges(edges).select(
            "source", F.explode(F.array("source", "target")).alias("near")
        )
        representative = F.min_by(
            "near", F.struct(F.xxhash64("near", F.lit(seed)), "near")
        )
        # Filtering both sides of the self-join gives them identical plans, so Spark reuses the shuffle.
        parents = (
            neighbourhoods.filter(F.isnotnull("source"))
            .groupBy("source")
            .agg(representative)
            .toDF("node", "component")
        )
        mappings.append(materialize(relabel(parents, "component", parents)))
        contracted = relabel(edges, ["source", "target"], mappings[-1])
        endpoints = F.least("source", "target").alias("source"), F.greatest(
            "source", "target"
        ).alias("target")
        remaining_edges, metrics = materialize_with(
            contracted.filter(F.col("source") != F.col("target"))
            .select(*endpoints)
            .distinct(),
            edges=F.count("*"),
        )
        release(edges)
        edges = remaining_edges
        if not metrics["edges"]:
            break
    release(edges)

    # Compose the mappings in reverse order so that each one is joined with a smaller table.
    components = mappings.pop()
    for mapping in reversed(mappings):
        previous_components = components
        components = materialize(relabel(mapping, "component", components))
        release(mapping, previous_components)
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``score``, ``weight_in`` and ``weight_out``.

    Teleportation and sink nodes contribute the same mass to every node. That mass is tracked in one
    virtual node instead of being added to each score, so an iteration needs no global aggregation.
    """
    weights = merge_counts(
        "node",
        edges.select(F.col("target").alias("node"), F.col("weight").alias("weight_in")),
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("weight_out")
        ),
    )
    is_sink = F.col("weight_out") == 0
    nodes, metrics = materialize_with(
        _with_ids(weights), nodes=F.count("*"), sinks=F.count_if(is_sink)
    )
    uniform_mass = 1 / max(metrics["nodes"], 1)

    indexed_edges = salted_joins(
        edges,
        (
            nodes.select("node", "id", "weight_out").toDF(
                "source", "from", "weight_out"
            ),
            "source",
        ),
        (nodes.select("node", "id").toDF("target", "to"), "target"),
    )
    edge_transitions = _select_transitions(
        indexed_edges,
        F.col("from"),
        F.col("to"),
        damping * F.col("weight") / F.col("weight_out"),
    )
    one_row = edges.sparkSession.range(1, numPartitions=1)
    transitions = union_all(
        edge_transitions,
        edge_transitions.groupBy(F.lit(_TELEPORT_NODE_ID).alias("id"), "to").agg(
            F.sum("share").alias("share")
        ),
        _select_transitions(
            nodes.filter(is_sink),
            F.col("id"),
            _TELEPORT_NODE_ID,
            damping * uniform_mass,
        ),
        _select_transitions(
            one_row,
            _TELEPORT_NODE_ID,
            _TELEPORT_NODE_ID,
            damping * uniform_mass * metrics["sinks"],
        ),
        _select_transitions(
            one_row, _RESTART_NODE_ID, _TELEPORT_NODE_ID, (1 - damping) * uniform_mass
        ),
        _select_transitions(one_row, _RESTART_NODE_ID, _RESTART_NODE_ID, 1.0),
    )
    mass = _propagate_mass(
        union_all(
            _select_mass(one_row, _TELEPORT_NODE_ID, uniform_mass),
            _select_mass(one_row, _RESTART_NODE_ID, 1.0),
        ),
        [transitions],
        iterations,
    )
    teleport_mass = (
        mass.filter(F.col("id") == _TELEPORT_NODE_ID).select("mass").scalar()
    )
    score = (F.zeroifnull("mass") + teleport_mass).alias("score")
    return nodes.join(mass, "id", "left").select(
        "node", score, "weight_in", "weight_out"
    )


def bipartite_random_walk(
    edges: DataFrame, is_start: Column, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run a random walk with restart on a bipartite graph, from sources to targets and back.

    The sources matching ``is_start`` share an initial mass of 1, and ``1 - damping`` of the mass returns
    to them after each round trip. The result has each ``source`` reached and its final ``mass``.
    """
    sources, metrics = materialize_with(
        _with_ids(edges.groupBy("source").agg(F.count("*").alias("degree"))),
        starts=F.count_if(is_start),
    )
    targets = materialize(_with_ids(edges.groupBy("target").count())).toDF(
        "target", "far_degree", "far_id"
    )
    indexed_edges = materialize(
        salted_joins(edges, (sources, "source"), (targets, "target")).drop(
            "source", "target"
        )
    )

    start_nodes = sources.filter(is_start)
    start_mass = 1 / max(metrics["starts"], 1)
    one_row = edges.sparkSession.range(1, numPartitions=1)
    restart_self_loop = _select_transitions(
        one_row, _RESTART_NODE_ID, _RESTART_NODE_ID, 1.0
    )
    forward = union_all(
        _select_transitions(
            indexed_edges, F.col("id"), F.col("far_id"), 1 / F.col("degree")
        ),
        restart_self_loop,
    )
    backward = union_all(
        _select_transitions(
            indexed_edges, F.col("far_id"), F.col("id"), damping / F.col("far_degree")
        ),
        _select_transitions(
            start_nodes, _RESTART_NODE_ID, F.col("id"), (1 - damping) * start_mass
        ),
        restart_self_loop,
    )
    mass = _propagate_mass(
        union_all(
            _select_mass(start_nodes, F.col("id"), start_mass),
            _select_mass(one_row, _RESTART_NODE_ID, 1.0),
        ),
        [forward, backward],
        iterations,
    )
    return sources.join(mass, "id").select("source", "mass")


def _propagate_mass(
    mass: DataFrame, transition_tables: Sequence[DataFrame], iterations: int
) -> DataFrame:
    """Propagate ``mass`` through each transition table in order, repeating ``iterations`` times.

    Several hops are batched into one query plan, in which Spark shuffles each transition table only once.
    ``mass`` is the build side of each shuffle hash join, so the transitions are neither sorted nor broadcast.
    """
    materialized = [materialize(transitions) for transitions in transition_tables]
    hops = [
        (transitions, find_hot_keys(transitions, "id")) for transitions in materialized
    ] * iterations
    for batch in itertools.batched(hops, _HOPS_PER_PLAN):
        previous_mass = mass
        for transitions, hot_keys in batch:
            contributions = salted_join(
                transitions, mass.hint("shuffle_hash"), "id", hot=hot_keys
            ).groupBy(F.col("to").alias("id"))
            mass = contributions.agg(
                F.sum(F.col("mass") * F.col("share")).alias("mass")
            )
        mass = materialize(mass)
        release(previous_mass)
    release(*materialized)
    return mass


def _with_ids(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _select_transitions(
    df: DataFrame, from_id: Column | int, to_id: Column | int, share: Column | float
) -> DataFrame:
    endpoints = F.lit(from_id).cast("bigint").alias("id"), F.lit(to_id).cast(
        "bigint"
    ).alias("to")
    return df.select(*endpoints, F.lit(share).alias("share"))


def _select_mass(df: DataFrame, node_id: Column | int, mass: float) -> DataFrame:
    return df.select(
        F.lit(node_id).cast("bigint").alias("id"), F.lit(mass).alias("mass")
    )
