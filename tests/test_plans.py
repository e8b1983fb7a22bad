"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from playlytics.queries.directory import discover_queries

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query_name: str) -> str:
        discover_queries()[query_name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_top_artists_reads_one_column_and_shuffles_once(plan_of):
    plan = plan_of("top_artists")
    assert "ReadSchema: struct<artist_name:string>" in plan
    assert (count("Exchange", plan), count("TakeOrderedAndProject", plan)) == (1, 1)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(op,delete\)", plan_of("delete_playlists")
    )


@pytest.mark.parametrize("name", ["user_favorites", "weekly_track_chart"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Arguments: .*row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "decode_messages",
        "sliding_counts",
        "history_quality_report",
        "find_playlists",
        "listener_profiles",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["sliding_counts", "catalog_diff"])
def test_json_is_parsed_and_validated_once(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("from_json"), plan.count("xxhash64")) == (1, 2)
