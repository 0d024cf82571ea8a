"""Retention, growth, unusual months and the watchlist report."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests.oracle import assert_same, duck
from trendline.operators import backtest, cohorts, ranking, reports
from trendline.plans import forecasting, history

FOLDS = "game_name string, row_no int, date date, y double, pred double, naive double"


@pytest.mark.parametrize("size", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("job, sql", [
    (history.cohort_retention, history.COHORT_RETENTION_SQL), (history.market_growth, history.MARKET_GROWTH_SQL),
    (history.watchlist_report, history.WATCHLIST_REPORT_SQL)])
def test_equals_sql(spark, request, size, job, sql):
    folder = request.getfixturevalue(size)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_retention_of_small_cohorts(spark):
    def rows(appid, start, *players):
        return [(appid, 2020, dt.date(2020, start + k, 1), p) for k, p in enumerate(players) if p != "gap"]
    fact = spark.createDataFrame(
        rows(1, 1, 100.0, 50.0, 20.0) + rows(2, 3, 10.0, "gap", 10.0) + rows(3, 5, 0.0, 7.0) + rows(1, 1, 40.0)
        + [(4, 2019, None, 5.0), (4, 2021, dt.date(2021, 1, 1), 8.0), (4, 2021, dt.date(2021, 2, 1), math.nan), (5, 2018, None, 1.0)],
        "appid long, year int, date date, avg_players double")
    got = {(r.cohort, r.age): tuple(r)[2:] for r in cohorts.cohort_retention(fact).collect()}
    assert got == {(2020, 0): (3, 110.0, 1.0), (2020, 1): (2, 57.0, 0.5), (2020, 2): (2, 30.0, 0.6), (2019, 0): (1, 8.0, 1.0)}
    assert cohorts.cohort_retention(fact.limit(0)).count() == 0


def test_growth_over_a_gap(spark):
    rows = [(dt.date(2025, 1, 1), 1, 10.0), (dt.date(2025, 1, 1), 2, 5.0), (dt.date(2025, 2, 1), 1, 12.0),
            (dt.date(2025, 2, 1), 3, 1.0), (dt.date(2025, 4, 1), 1, 9.0)]
    got = ranking.market_growth(spark.createDataFrame(rows, "date date, appid long, avg_players double")).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [
        (2, 15.0, 0.0, 0.0, 15.0, 0.0, None), (2, 13.0, 10.0, 12.0, 1.0, 5.0, 20.0), (1, 9.0, 0.0, 0.0, 9.0, 0.0, None)]


def test_unusual_months_of_the_stored_series(spark, sf_small):
    series = defaultdict(list)
    folds = forecasting.backtest_seasonal(spark, sf_small).orderBy("row_no").collect()
    for r in folds:
        series[r.game_name].append(r)
    want, close = {}, set()
    for name, rows in series.items():
        errors = [0.0 if abs(r.y - r.pred) <= 1e-6 * abs(r.y) else r.y - r.pred for r in rows]
        for k in range(12, len(rows)):
            spread = math.sqrt(sum(e * e for e in errors[:k]) / k)
            if abs(abs(errors[k]) - 3 * spread) <= 1e-6 * 3 * spread:
                close.add((name, rows[k].row_no))
            elif abs(errors[k]) > 3 * spread:
                want[name, rows[k].row_no] = errors[k] / spread if spread else None
    got = {(r.game_name, r.row_no): r.score for r in forecasting.unusual_months(spark, sf_small).collect()}
    assert set(got) - close == set(want) and want
    assert all(got[k] == pytest.approx(want[k], rel=1e-5) for k in want)


def test_first_error_after_perfect_forecasts_has_no_score(spark):
    rows = [("g", k, None, 100.0 + 50 * (k == 12), 100.0, 100.0) for k in range(14)]
    got = backtest.unusual_months(spark.createDataFrame(rows, FOLDS)).collect()
    assert [(r.row_no, r.score) for r in got] == [(12, None)]


def test_watchlist_names_match_up_to_case_and_space(spark):
    names = spark.createDataFrame([(" Deep\t\nRock ",), ("deep rock",), (" \n",), (None,), ("Deep-Rock",)], "game_name string")
    assert [r[0] for r in names.select(reports.plain_name("game_name")).collect()] == ["deep rock", "deep rock", None, None, "deep-rock"]
