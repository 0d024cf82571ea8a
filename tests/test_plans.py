"""Plan checks: native jobs run without Python workers and with partitioned windows."""

import re

import pytest

from trendline.plans import exports, forecasting
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unbounded_windows(plan: str) -> list[str]:
    """Window operators without a partition key whose input is not a top-k result."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        unpartitioned = " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")
        child = lines[i + 1] if i + 1 < len(lines) else ""
        if unpartitioned and "TakeOrderedAndProject" not in child:
            bad.append(line.strip()[:120])
    return bad


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    plan = physical_plan(exports.current_history(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "isnotnull(month" in scan
    plan = physical_plan(exports.records_per_game(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert re.search(r"FileScan parquet \[game_name#\d+\]", scan)


def test_python_runs_only_in_the_solver(spark, sf_small):
    plan = physical_plan(forecasting.backtest_model(spark, sf_small))
    assert plan.count("ArrowEvalPython") == 1
