"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from playlytics.filesystem import list_folder
from playlytics.llm.chat import as_reply_chains, format_reply_trees
from playlytics.llm.chat_template import extract_spans, parse_turns
from playlytics.workspace import shared_folder
from tests.llm.corpora import sort_rows_null_safe, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id int, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_best_paths(messages: list[tuple], branches: int) -> list[list[str]]:
    by_id = {message[1]: message for message in messages}
    paths = []
    for leaf in by_id.keys() - {message[2] for message in messages}:
        path = [by_id[leaf]]
        while path[0][2] in by_id:
            path.insert(0, by_id[path[0][2]])
        scores = [message[5] for message in path if message[5] is not None]
        paths.append(
            (
                not scores,
                -sum(scores) / max(len(scores), 1),
                -len(path),
                leaf,
                [m[4] for m in path],
            )
        )
    return [path[-1] for path in sorted(paths)[:branches]]


def test_top_branches_match_reference_traversal(spark, as_if_large, assert_native):
    rng = random.Random(0)
    parent_funcs = {
        1: lambda n: n - rng.randint(1, 3),
        2: lambda n: 0 if n else None,
        None: lambda n: (n - 1) // 2,
    }
    trees = {
        conv_id: [
            (
                conv_id,
                n,
                get_parent(n),
                "user",
                f"m{n}",
                rng.choice([None, 0.0, 1.0, 4.0]),
            )
            for n in range(30)
        ]
        for conv_id, get_parent in parent_funcs.items()
    }
    cyclic_rows = [
        (3, 1, 2, "user", "a", 9.0),
        (3, 2, 1, "user", "b", 9.0),
        (3, 3, 2, "user", "c", 9.0),
    ]
    rows = [
        *sum(trees.values(), []),
        *trees[1][:5],
        *cyclic_rows,
        (4, 1, 1, "", "", 0.0),
        (5, None, None, None, None, None),
    ]
    formatted = assert_native(
        format_reply_trees(
            with_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA)),
            branches=3,
        )
    )
    expected = [
        (conv_id, *ranked)
        for conv_id in trees
        for ranked in enumerate(reference_best_paths(trees[conv_id], 3), 1)
    ]
    actual = formatted.select(
        "conv_id", "branch", parse_turns("formatted")["text"]
    ).collect()
    assert sort_rows_null_safe(actual) == sort_rows_null_safe([*expected, (5, 1, [""])])


def test_only_messages_and_selected_paths_remain_materialized(spark):
    chain = spark.createDataFrame(
        [(1, n, n - 1, "user", f"m{n}", None) for n in range(20)], MESSAGES_SCHEMA
    )
    folders_before = set(list_folder(spark, shared_folder(spark)))
    formatted = format_reply_trees(chain)
    assert len(set(list_folder(spark, shared_folder(spark))) - folders_before) == 2
    assert formatted.select(parse_turns("formatted")["text"]).first()[0] == [
        f"m{n}" for n in range(20)
    ]


def test_turns_and_loss_mask_round_trip_with_adversarial_text(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[TEXT]",
        "[/ROLE]",
        "\\",
        "[",
        "<",
        "\n",
        "$1",
        "🎵",
        "é",
    ]
    roles = ["user", "assistant", "system", "tool", "[TEXT]\\", ""]
    adversarial_turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
        for _ in range(400)
    ]
    adversarial_turns[7] = "assistant", "very long [ " * 100_000
    fixed_rows = [
        (-1, None, None, "z"),
        (-1, 1, "assistant", "é</s>"),
        (-1, 0, "user", None),
        (-1, 1, "assistant", "é</s>"),
    ]
    rows = [(i // 4, i, *turn) for i, turn in enumerate(adversarial_turns)] + fixed_rows
    formatted = format_reply_trees(
        as_reply_chains(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    loss_texts = extract_spans(F.col("formatted"), "loss_spans").alias("loss")
    fixed_result, *adversarial_results = sorted(
        formatted.select(
            "*", parse_turns("formatted").alias("turns"), loss_texts
        ).collect()
    )
    assert (
        fixed_result.formatted
        == r"<s>[INST][/INST][REPLY]é<\/s></s>[REPLY]é<\/s></s>[ROLE][TEXT]z[/ROLE]"
    )
    assert fixed_result.loss_spans == [(23, 7), (41, 7)]
    assert [
        turn for row in adversarial_results for turn in row.turns
    ] == adversarial_turns
    assert [text for row in adversarial_results for text in row.loss] == [
        text for role, text in adversarial_turns if role == "assistant"
    ]
