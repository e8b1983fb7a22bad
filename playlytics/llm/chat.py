"""Convert reply trees to training conversations with a loss mask. Everything runs in the JVM."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm import chat_template
from playlytics.llm.common import stage, stage_with_count, stage_with_aggregates
from playlytics.operators.frames import (
    broadcast_if_small,
    collect_ordered_list,
    union_all,
)
from playlytics.operators.ordered import OrderedGroups
from playlytics.operators.skew import salted_join
from playlytics.workspace import promote_to_parent_scope, scratch_scope

# Totals per path segment: message count, scored message count and sum of scores.
_SUM_COLUMNS = ("turns", "rated", "points")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. Paths are ranked by mean score, unscored ones last, then by length,
    then by leaf id. The result has ``conv_id``, ``branch`` (1-based), ``leaf_id``, ``score``, the
    ``formatted`` text, and ``loss_spans``: the UTF-8 byte ranges of the ``loss_role`` messages within it.

    A null role or text is treated as empty, and null is a valid ``conv_id``. A message whose
    parent is null or missing is a root. Rows are deduplicated by ``message_id``, null included, keeping
    the first in sort order. Messages in a reply cycle are dropped, along with their descendants.
    """
    role, text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    parent_id = (
        F.col("parent_id")
        .try_cast(messages.schema["message_id"].dataType)
        .alias("parent_id")
    )
    first_message = F.min(
        F.struct(parent_id, role, text, F.col("score").cast("double").alias("score"))
    )
    deduped = messages.groupBy("conv_id", "message_id").agg(
        first_message.alias("message")
    )
    nodes = stage(
        deduped.select(
            "conv_id",
            "message_id",
            "message.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    with scratch_scope():
        path_nodes, row_count = stage_with_count(_select_best_paths(nodes, branches))
        path_nodes = broadcast_if_small(promote_to_parent_scope(path_nodes), row_count)
    return _format_conversations(
        nodes.select("node", "conv_id", "role", "text").join(path_nodes, "node"),
        loss_role,
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    Every row is kept and replies to the previous one. Null turns sort last, and ties break by role and text.
    """
    role, text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(
        "conv_id", F.isnull("turn").alias("unplaced"), "turn", role, text
    )
    groups = OrderedGroups.of(rows, ["conv_id"], ["unplaced", "turn", "role", "text"])
    numbered = groups.with_count_before("message_id", F.lit(True)).rows
    parent_id = F.col("message_id") - 1
    score = F.lit(None).cast("double")
    return numbered.select(
        "conv_id",
        "message_id",
        parent_id.alias("parent_id"),
        "role",
        "text",
        score.alias("score"),
    )


def _select_best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    """Return each ``node`` on a top-ranked path, with its ``height`` above the leaf and the path's metadata."""
    levels = _build_ancestor_levels(nodes)
    paths = union_all(*[level.filter(F.isnull("above")) for level, _ in levels])
    parents = levels[0][0].select(F.col("above").alias("node")).distinct()
    leaves = paths.join(parents, "node", "left_anti").join(
        nodes.select("node", "conv_id", "message_id"), "node"
    )
    score = F.try_divide("points", "rated")
    rank = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(
            score.desc(), F.desc("turns"), "message_id"
        )
    )
    path_columns = (
        rank.alias("branch"),
        F.col("message_id").alias("leaf_id"),
        score.alias("score"),
    )
    path_nodes = leaves.select(*path_columns, "node", F.lit(0).alias("height")).filter(
        F.col("branch") <= branches
    )

    # Binary lifting: every height is a sum of distinct powers of two. Taking long jumps first keeps the table small.
    for power, (level, active_count) in reversed(list(enumerate(levels[:-1]))):
        jumps = broadcast_if_small(
            level.filter(F.isnotnull("above")).select("node", "above"), active_count
        )
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("height") + 2**power).alias("height")
        )
        expanded = F.inline(F.array(F.struct("node", "height"), ancestor))
        path_nodes = (
            path_nodes.join(jumps, "node", "left")
            .select("branch", "leaf_id", "score", expanded)
            .filter(F.isnotnull("node"))
        )
    return path_nodes


def _build_ancestor_levels(nodes: DataFrame) -> list[tuple[DataFrame, int]]:
    """Build ancestor tables by pointer jumping, doubling the path segment length with each self-join.

    Level ``k`` holds the sums over up to ``2 ** k`` messages from a ``node`` upwards and the next ancestor,
    ``above``, which is null once the root is included. Each level is paired with its count of active
    nodes, those that have not reached a root. Only active nodes continue to the next level.
    """
    replies = nodes.select(
        "node",
        "score",
        F.struct("conv_id", F.col("parent_id").alias("id")).alias("parent"),
    )
    parents = nodes.filter(F.isnotnull("message_id")).select(
        F.col("node").alias("above"),
        F.struct("conv_id", F.col("message_id").alias("id")).alias("parent"),
    )
    initial_sums = (
        F.lit(1).cast("bigint"),
        F.isnotnull("score").cast("bigint"),
        F.zeroifnull("score"),
    )
    segments = salted_join(replies, parents, "parent", "left").select(
        "node", "above", *initial_sums
    )
    levels = []
    while True:
        level, metrics = stage_with_aggregates(
            segments.toDF("node", "above", *_SUM_COLUMNS), climbing=F.count("above")
        )
        # If no node reaches its root at this level, only cycles remain.
        only_cycles = bool(levels) and metrics["climbing"] == levels[-1][1]
        levels.append((level, metrics["climbing"]))
        if not metrics["climbing"] or only_cycles:
            return levels
        all_segments = union_all(
            level,
            *[prev_level.filter(F.isnull("above")) for prev_level, _ in levels[:-1]],
        )
        ancestors = all_segments.select(
            F.col("node").alias("above"),
            F.struct("above", *_SUM_COLUMNS).alias("upper"),
        )
        joined = salted_join(level.filter(F.isnotnull("above")), ancestors, "above")
        segments = joined.select(
            "node",
            "upper.above",
            *[F.col(name) + F.col(f"upper.{name}") for name in _SUM_COLUMNS],
        )


def _format_conversations(path_nodes: DataFrame, loss_role: str) -> DataFrame:
    path_keys = ["conv_id", "branch"]
    role = F.col("role")
    turns = path_nodes.select(
        *path_keys,
        "leaf_id",
        "score",
        "role",
        (-F.col("height")).alias("place"),
        chat_template.turn_prefix(role).alias("opening"),
        chat_template.escape(F.col("text")).alias("body"),
        chat_template.turn_suffix(role).alias("closing"),
    )
    turn = F.concat("opening", "body", "closing")
    length = F.octet_length("body")
    window = (
        Window.partitionBy(*path_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        len(chat_template.BOS_TOKEN)
        + F.sum(F.octet_length(turn)).over(window)
        - F.octet_length("closing")
        - length
    )
    span = F.when(
        role == loss_role,
        F.struct(start.cast("int").alias("start"), length.alias("length")),
    )
    text = F.concat(
        F.lit(chat_template.BOS_TOKEN),
        F.array_join(collect_ordered_list(turn, "place"), ""),
    )
    conversations = turns.withColumn("span", span).groupBy(
        *path_keys, "leaf_id", "score"
    )
    return conversations.agg(
        text.alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
