"""Fixtures for the corpus operators."""

import pytest

from playlytics.llm import common


@pytest.fixture
def assert_native(monkeypatch):
    """Fail on Python UDFs, Cartesian products or nested loop joins in materialized plans.

    Returns the same check for use on a final result.
    """
    original_materialize = common.materialize_with

    def check_plan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
        )
        return df

    monkeypatch.setattr(
        common,
        "materialize_with",
        lambda df, /, **aggregates: original_materialize(check_plan(df), **aggregates),
    )
    return check_plan
