"""Exact co-occurrence counts for item pairs, such as listeners shared by two artists or playlists by two tracks.

Pairs far outnumber memberships, so the raw pairs are never shuffled. Items are partitioned into blocks,
and each pair of blocks forms a tile. A group's item ids are shuffled to the tiles in which it has a pair,
batched with those of many other groups. Each tile counts its pairs a few items at a time and emits only
those that can appear in the result.

Heavy groups are not expanded into pairs even within a tile. Items that belong to the same heavy groups
form an equivalence class, represented by a few of its items. Two items that share no light group have
the same overlap as their classes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.kernels.overlaps import TileOverlapCounter
from playlytics.operators.frames import broadcast_if_small, union_all, total
from playlytics.operators.ranking import with_row_number, top_n_per_group
from playlytics.operators.skew import grid_join, salted_join, salted_joins
from playlytics.session import shuffle_partitions
from playlytics.workspace import materialize, materialize_with

MAX_LIGHT_ITEMS = 1000

# A membership is replicated at most once per block. Blocks are added only if a tile would be too large for one task.
_MIN_BLOCKS = 16
_ENTRIES_PER_BLOCK = 5_000_000

_PAIR = ("id", "other_id")


@dataclass(frozen=True)
class _Memberships:
    """The indexed ``items`` and at most ``count`` ``entries``, each pairing a ``group`` with an item ``id``.

    ``decisive`` lists the heavy groups of which a pair must share at least one to reach the minimum
    overlap through heavy groups alone. It is None if no pair can.
    """

    items: DataFrame
    entries: DataFrame
    count: int
    decisive: DataFrame | None


def overlapping_pairs(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return all item pairs that share at least ``min_overlap`` groups, with the smaller item as ``item``.

    ``members`` must have distinct, non-null ``group`` and ``item`` rows, and should be materialized because
    it is read several times. The result has ``item``, ``other``, their ``overlap``, their group counts as
    ``size`` and ``other_size``, and order-preserving integer ids as ``id`` and ``other_id``.
    """
    is_ordered_pair = F.col("id") < F.col("other_id")
    memberships = _index_memberships(members, min_overlap)
    pairs = _count_tile_overlaps(
        memberships.entries, memberships.count, min_overlap
    ).filter(is_ordered_pair)
    if memberships.decisive is not None:
        items = memberships.items.dropna(subset="class").select("id", "class")
        representative_entries = _heavy_entries(
            memberships, items.filter(F.col("id") == F.col("class"))
        )
        class_pairs = materialize(
            _count_tile_overlaps(*representative_entries, min_overlap).toDF(
                "class", "other_class", "overlap"
            )
        )
        heavy_pairs = grid_join(
            grid_join(items, class_pairs, "class"),
            items.toDF("other_id", "other_class"),
            "other_class",
        )
        pairs = _merge_pair_counts(pairs, heavy_pairs.filter(is_ordered_pair))
    return _resolve_item_ids(pairs, memberships.items)


def closest_items(
    members: DataFrame, n: int, min_overlap: int, *, by_cosine: bool = False
) -> DataFrame:
    """Return each item's ``n`` nearest neighbours by ``overlap`` or ``cosine``, with their ``rank``.

    The other columns match ``overlapping_pairs``. Cosine similarities are compared to nine decimal
    places, and ties go to the smaller neighbour.
    """
    is_not_self_pair = F.col("id") != F.col("other_id")
    order = [
        (F.round("score", 9) if by_cosine else F.col("overlap")).desc(),
        "other_id",
    ]
    memberships = _index_memberships(members, min_overlap)
    pairs = _count_tile_overlaps(
        memberships.entries,
        memberships.count,
        min_overlap,
        n + 1,
        memberships.items if by_cosine else None,
    )
    if memberships.decisive is not None:
        # Items with equal class keys score the same on heavy groups alone, so only the first n + 1 are candidates.
        class_keys = ["class", "size"] if by_cosine else ["class"]
        item_classes = memberships.items.dropna(subset="class").select(
            "id", *class_keys
        )
        representatives = materialize(
            top_n_per_group(item_classes, class_keys, ["id"], n + 1)
        )
        candidates = _count_tile_overlaps(
            *_heavy_entries(memberships, representatives),
            min_overlap,
            n + 1,
            representatives if by_cosine else None,
        )
        query_items = representatives.filter(F.col("rank") == 1).drop("rank")
        class_neighbours = (
            top_n_per_group(candidates, "id", order, n + 1)
            .join(query_items, "id")
            .drop("id", "rank")
        )
        light_pairs = top_n_per_group(pairs, "id", order, n + 1).drop("rank")
        pairs = _merge_pair_counts(
            light_pairs,
            salted_join(item_classes, materialize(class_neighbours), class_keys),
        )
    top_pairs = _resolve_item_ids(
        top_n_per_group(pairs.filter(is_not_self_pair), "id", order, n).drop("score"),
        memberships.items,
    )
    return top_pairs.withColumn(
        "cosine", F.col("overlap") / F.sqrt(F.col("size") * F.col("other_size"))
    )


def _index_memberships(members: DataFrame, min_overlap: int) -> _Memberships:
    is_heavy = F.col("length") > MAX_LIGHT_ITEMS
    group_sizes = members.groupBy("group").agg(F.count("*").alias("length"))
    groups, metrics = materialize_with(
        group_sizes.withColumn("number", F.monotonically_increasing_id()),
        entries=total("length"),
        heavy=F.count_if(is_heavy),
    )
    # Only heavy groups need their number, and they are few enough to broadcast, which avoids shuffling the members.
    heavy_groups = broadcast_if_small(
        groups.filter(is_heavy).drop("length"), metrics["heavy"]
    )
    tagged_members = salted_join(members, heavy_groups, "group", "left")
    heavy_group_numbers = F.sort_array(F.collect_list("number")).alias("heavy")
    item_stats = tagged_members.groupBy("item").agg(
        F.count("*").alias("size"), heavy_group_numbers
    )
    indexed_items = with_row_number(
        item_stats.filter(F.col("size") >= min_overlap), ["item"], "id", start=0
    )
    classes = (
        indexed_items.filter(F.size("heavy") >= max(min_overlap, 1))
        .groupBy("heavy")
        .agg(F.min("id").alias("class"))
    )
    # An item has a null class if it is in too few heavy groups to reach the minimum overlap through them alone.
    items = materialize(
        salted_join(indexed_items, materialize(classes), "heavy", "left")
    )

    # The largest min_overlap - 1 groups cannot reach the minimum alone, so they only add to pairs from other groups.
    num_excluded = max(min_overlap - 1, 0)
    decisive = None
    if metrics["heavy"] > num_excluded:
        largest_groups = groups.orderBy(F.desc("length"), "number").limit(num_excluded)
        decisive = (
            groups.filter(is_heavy)
            .join(largest_groups, "number", "left_anti")
            .select("number")
        )
    indexed_members = salted_join(tagged_members, items.select("item", "id"), "item")
    entries = indexed_members.select("group", "id", F.isnull("number").alias("paired"))
    return _Memberships(items, entries, metrics["entries"], decisive)


def _heavy_entries(
    memberships: _Memberships, selected_items: DataFrame
) -> tuple[DataFrame, int]:
    """Return the heavy-group entries of ``selected_items`` and their row count."""
    exploded = memberships.items.join(selected_items, "id", "left_semi").select(
        "id", F.explode("heavy").alias("number")
    )
    flagged = salted_join(
        exploded,
        memberships.decisive.withColumn("paired", F.lit(True)),
        "number",
        "left",
    )
    entries, metrics = materialize_with(
        flagged.fillna(False, "paired"), entries=F.count("*")
    )
    return entries.withColumnRenamed("number", "group"), metrics["entries"]


def _count_tile_overlaps(
    entries: DataFrame,
    count: int,
    min_overlap: int,
    n: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``TileOverlapCounter`` per tile over ``count`` entries. With item ``sizes``, add the cosine as ``score``."""
    blocks = max(_MIN_BLOCKS, math.ceil(count / _ENTRIES_PER_BLOCK))
    num_partitions = max(
        shuffle_partitions(entries.sparkSession),
        math.ceil(count * blocks / _ENTRIES_PER_BLOCK),
    )
    kernel = TileOverlapCounter(blocks, min_overlap, n, by_cosine=sizes is not None)
    tile_inputs = _pack_tile_entries(entries, blocks, num_partitions)
    if kernel.by_cosine:
        tile_inputs = union_all(tile_inputs, _item_sizes_by_tile(sizes, blocks))
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    overlaps = (
        tile_inputs.withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        .repartitionById(min(math.comb(blocks + 1, 2), num_partitions), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: kernel.receive(rows),
            "id bigint, other_id bigint, overlap bigint, score double",
        )
    )
    return overlaps if kernel.by_cosine else overlaps.drop("score")


def _pack_tile_entries(entries: DataFrame, blocks: int, num_shards: int) -> DataFrame:
    """Batch groups by tile and shard into flattened ``ids`` and per-group ``lengths`` for each of the two blocks.

    A group has only a few ids per tile, so with one row per group the row overhead would far exceed the data.
    """
    slices = (
        _assign_blocks(entries, blocks)
        .repartition("group", "block")
        .groupBy("group", "block", "paired")
        .agg(F.collect_list("id").alias("ids"))
    )
    slice_pairs = (
        slices.withColumn("shard", F.pmod(F.hash("group"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "group", "paired")
        .agg(F.collect_list(F.struct("block", "ids")).alias("slices"))
        .select("shard", "paired", "slices", F.inline("slices"))
        .select(
            "shard",
            "paired",
            "block",
            "ids",
            F.inline("slices").alias("other_block", "other_ids"),
        )
        .filter(F.col("block") <= F.col("other_block"))
    )
    packed_columns = {}
    for prefix in ("", "other_"):
        id_arrays = F.col(f"held.{prefix}ids")
        packed_columns |= {
            f"{prefix}ids": F.flatten(id_arrays),
            f"{prefix}lengths": F.transform(id_arrays, lambda ids: F.size(ids)),
        }
    return (
        slice_pairs.groupBy("block", "other_block", "shard", "paired")
        .agg(F.collect_list(F.struct("ids", "other_ids")).alias("held"))
        .withColumns(packed_columns)
        .drop("shard", "held")
    )


def _item_sizes_by_tile(items: DataFrame, blocks: int) -> DataFrame:
    """Collect each block's ``sized_ids`` and ``sizes``, replicated to every tile of that block."""
    id_size_pairs = F.collect_list(
        F.struct("id", F.col("size").cast("int").alias("size"))
    ).alias("held")
    return (
        _assign_blocks(items, blocks)
        .groupBy("block")
        .agg(id_size_pairs)
        .select(
            "block",
            F.col("held.id").alias("sized_ids"),
            F.col("held.size").alias("sizes"),
        )
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )


def _assign_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    return rows.withColumn("id", F.col("id").cast("int")).withColumn(
        "block", F.col("id") % blocks
    )


def _merge_pair_counts(light: DataFrame, heavy: DataFrame) -> DataFrame:
    """Union and deduplicate the pairs. For a pair in both inputs, only ``light`` has the full overlap."""
    aggregations = [
        F.max(name).alias(name) for name in light.columns if name not in _PAIR
    ]
    return (
        union_all(light, heavy.select(*light.columns))
        .groupBy(*_PAIR)
        .agg(*aggregations)
    )


def _resolve_item_ids(pairs: DataFrame, items: DataFrame) -> DataFrame:
    lookup = items.select("id", "item", "size")
    return salted_joins(
        materialize(pairs),
        (lookup, "id"),
        (lookup.toDF("other_id", "other", "other_size"), "other_id"),
    )
