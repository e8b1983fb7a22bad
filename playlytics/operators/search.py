"""Top-n maximum inner product search between two vector tables, without scoring every pair.

Items are partitioned into cells of bounded size, each with an upper bound on its scores. A query
first probes its most promising cell. The ``n``-th score found there prunes every cell whose upper
bound is lower, and a second pass probes the few that remain. The result is exact.

Partitioning by vector norm follows Teflioudi, Gemulla and Mykytiuk, "LEMP" (SIGMOD 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from playlytics.functions import vectors
from playlytics.kernels.vectors import (
    CellDirectory,
    CellSearch,
    angles_to_pivots,
    nearest_pivots,
)
from playlytics.operators.frames import broadcast_if_small
from playlytics.operators.ranking import with_row_number, top_n_per_group
from playlytics.operators.skew import salted_join
from playlytics.session import shuffle_partitions
from playlytics.workspace import materialize, materialize_with

# Cell size grows to keep the cell count within this limit, which bounds the directory sent to every task.
_MAX_CELLS = 1 << 16
_QUERIES_PER_SHARD = 4096
_FOUND = (
    "query string, vector array<double>, floor double, "
    "matches array<struct<item:string,score:double>>, further array<bigint>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A search index that partitions rows of ``item`` and ``vector`` into cells."""

    _items: DataFrame
    _directory: CellDirectory

    @classmethod
    def by_length(cls, items: DataFrame, cell_size: int | None = None) -> "VectorIndex":
        """Build an index ordered by descending L2 norm. This suits latent factors, whose norms vary widely."""
        return cls._arrange(
            items,
            F.lit(0),
            vectors.l2_norm("vector"),
            _cell_size(items.count(), cell_size),
            None,
        )

    @classmethod
    def by_direction(
        cls, items: DataFrame, cell_size: int | None = None
    ) -> "VectorIndex":
        """Build an index that clusters unit (or zero) vectors around pivots sampled from them.

        The number of pivots roughly equals the vectors per pivot, so the cells narrow as the table grows.
        """
        count = items.count()
        size = _cell_size(count, cell_size or max(4 * math.isqrt(count), 256))
        is_nonzero = F.exists("vector", lambda value: value != 0)
        pivot_rows = (
            items.filter(is_nonzero)
            .orderBy(F.xxhash64("item"))
            .limit(4 * count // size)
            .collect()
        )
        if count <= size or not pivot_rows:
            return cls._arrange(items, F.lit(0), F.lit(1.0), size, None)
        pivots = np.array([row.vector for row in pivot_rows])
        with_pivot = materialize(
            items.withColumn(
                "pivot", _nearest_pivot_label(pivots, np.arange(len(pivots)))
            )
        )
        return cls._arrange(with_pivot, F.col("pivot"), F.lit(1.0), size, pivots)

    @classmethod
    def _arrange(
        cls,
        items: DataFrame,
        pivot: Column,
        norm: Column,
        size: int,
        pivots: np.ndarray | None,
    ) -> "VectorIndex":
        with_norm = items.select(
            "item", "vector", pivot.alias("pivot"), norm.alias("length")
        )
        indexed = with_row_number(
            with_norm, ["pivot", F.desc("length"), "item"], "place", start=0
        )
        indexed = indexed.withColumn(
            "cell", F.col("pivot") + F.floor(F.col("place") / size)
        )
        angle_udf = F.arrow_udf(
            lambda batch, pivot_ids: angles_to_pivots(batch, pivot_ids, pivots),
            "double",
        )
        with_angle = indexed.withColumn(
            "angle", F.lit(math.pi) if pivots is None else angle_udf("vector", "pivot")
        )
        cell_stats = with_angle.groupBy("cell", "pivot").agg(
            F.max("length").alias("length"),
            F.max("angle").alias("radius"),
            F.count("*").alias("size"),
        )
        cells = cell_stats.toArrow().sort_by(
            [("pivot", "ascending"), ("size", "descending"), ("cell", "ascending")]
        )
        directory = CellDirectory(
            *(np.array(cells[name]) for name in ("cell", "length", "pivot", "radius")),
            pivots
        )
        return cls(indexed.select("cell", "place", "item", "vector"), directory)

    def best_matches(
        self,
        queries: DataFrame,
        n: int,
        excluded: DataFrame | None = None,
        bound_scale: float = 1.0,
    ) -> DataFrame:
        """Return the top ``n`` items, with ``rank``, for each ``query`` and ``vector``, breaking ties by smallest item.

        ``excluded`` holds distinct ``query`` and ``item`` pairs to filter out. A ``bound_scale`` below 1
        prunes more cells and makes the search approximate: any missed item scores less than the last
        match divided by ``bound_scale``. The result is materialized, so it is cheap to reuse.
        """
        # Without pivots every query probes the same cell first, and that cell is small enough to broadcast.
        initial_items = (
            F.broadcast(self._items.filter(F.col("cell") == 0))
            if self._directory.pivots is None
            else self._items
        )
        exclusion_lists = (
            None
            if excluded is None
            else _build_exclusion_lists(excluded, initial_items)
        )
        first_pass = self._search(
            self._first_probes(queries),
            exclusion_lists,
            CellSearch(n, self._directory, bound_scale),
        )
        first_pass, metrics = materialize_with(
            first_pass, unsettled=F.count_if(F.size("further") > 0)
        )
        if not metrics["unsettled"]:
            exploded = first_pass.select("query", F.posexplode("matches"))
            return exploded.select("query", (F.col("pos") + 1).alias("rank"), "col.*")

        probes = first_pass.select(
            "query", "vector", "floor", F.explode("further").alias("cell")
        )
        if excluded is not None:
            pending = broadcast_if_small(
                first_pass.filter(F.size("further") > 0).select("query"),
                metrics["unsettled"],
            )
            candidates = self._items.join(
                F.broadcast(probes.select("cell").distinct()), "cell", "left_semi"
            )
            exclusion_lists = _build_exclusion_lists(
                salted_join(excluded, pending, "query", "left_semi"), candidates
            )
        results = first_pass.unionByName(
            self._search(probes, exclusion_lists, CellSearch(n))
        )
        matches = results.select("query", F.inline("matches"))
        return materialize(
            top_n_per_group(matches, "query", [F.desc("score"), "item"], n)
        )

    def _first_probes(self, queries: DataFrame) -> DataFrame:
        probes = queries.select("query", "vector", F.lit(-math.inf).alias("floor"))
        if self._directory.pivots is None:
            return probes.withColumn("cell", F.lit(0).cast("bigint"))
        pivot_ids, largest_cell_idx = np.unique(
            self._directory.pivot_of, return_index=True
        )
        initial_cell = _nearest_pivot_label(
            self._directory.pivots[pivot_ids], self._directory.cells[largest_cell_idx]
        )
        return materialize(probes.withColumn("cell", initial_cell))

    def _search(
        self, probes: DataFrame, exclusion_lists: DataFrame | None, kernel: CellSearch
    ) -> DataFrame:
        """Cogroup probes with their cells and run ``kernel``. A hot cell is replicated once per shard of its probes."""
        shard_count = F.ceil(F.count("*") / _QUERIES_PER_SHARD).alias("shards")
        # The unpartitioned window is safe: there is one row per cell, and the cell count is bounded.
        first_shard = F.sum("shards").over(Window.orderBy("cell")) - F.col("shards")
        cell_shards = F.broadcast(
            probes.groupBy("cell")
            .agg(shard_count)
            .withColumn("first_shard", first_shard)
        )
        if exclusion_lists is None:
            probes = probes.withColumn("skip", F.lit(None).cast("array<bigint>"))
        else:
            probes = probes.join(exclusion_lists, ["query", "cell"], "left")

        def group_by_shard(df: DataFrame, offset: Column) -> GroupedData:
            sharded = df.join(cell_shards, "cell").withColumn("offset", offset)
            sharded = sharded.select(
                *df.columns, (F.col("first_shard") + F.col("offset")).cast("int")
            )
            sharded = sharded.toDF(*df.columns, "shard")
            return sharded.repartitionById(
                shuffle_partitions(df.sparkSession), "shard"
            ).groupBy("shard")

        query_offset = F.pmod(F.xxhash64("query"), F.col("shards"))
        all_offsets = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        cogrouped = group_by_shard(probes, query_offset).cogroup(
            group_by_shard(self._items, all_offsets)
        )
        return cogrouped.applyInArrow(
            lambda shard_probes, cell: kernel.search(shard_probes, cell), _FOUND
        )


def _build_exclusion_lists(excluded: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the excluded positions in ``items`` per query and cell. Each list is bounded by the cell size."""
    excluded_positions = salted_join(
        excluded, items.select("item", "cell", "place"), "item"
    )
    return excluded_positions.groupBy("query", "cell").agg(
        F.collect_list("place").alias("skip")
    )


def _cell_size(count: int, requested_size: int | None) -> int:
    size = requested_size or min(max(8 * math.isqrt(count), 4096), 32768)
    return max(size, math.ceil(count / _MAX_CELLS))


def _nearest_pivot_label(pivots: np.ndarray, labels: np.ndarray) -> Column:
    return F.arrow_udf(lambda batch: nearest_pivots(batch, pivots, labels), "bigint")(
        "vector"
    )
