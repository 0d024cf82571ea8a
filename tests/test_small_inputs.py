import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.operators import cleaning, loading
from trendline.operators import exports as ops
from trendline.sources import schemas


def test_month_label_parsers(spark):
    cases = {
        "July 2025": (dt.date(2025, 7, 1), 2025, 7),
        "july 2025": (dt.date(2025, 7, 1), 2025, 1),
        "Jul 2025": (None, 2025, 1),
        "July  2025": (dt.date(2025, 7, 1), 2025, 7),
        " July 2025": (None, 2025, 7),
        "July 2025 x": (None, 2025, 7),
        "Last 30 Days": (None, 2025, 8),
        "July": (None, None, None),
        "July abc": (None, None, None),
        "July 2025\n": (None, 2025, 7),
        None: (None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "month string")
    year, month_num = labels.label_to_parts("month", dt.date(2025, 8, 15))
    got = {r.month: (r.d, r.y, r.m) for r in
           df.select("month", labels.label_to_date("month").alias("d"), year.alias("y"), month_num.alias("m")).collect()}
    assert got == cases


def test_date_to_label(spark):
    df = spark.createDataFrame([(dt.date(2025, 7, 1),), (None,)], "d date")
    assert [r.l for r in df.select(labels.date_to_label("d").alias("l")).collect()] == ["July 2025", None]


TRIM = {
    "A": [100, 600, 200, 700, 800, 900, 50],
    "B": [10, 20, 30],
    "C": [500, 500, 100, 600, 600, 600],
    "D": [100, 600, 700],
    "E": [600, None, 600, 600],
}
KEPT = {1: {"A": 6, "B": 3, "C": 6, "D": 2, "E": 4},
        2: {"A": 4, "B": 3, "C": 6, "D": 2, "E": 2},
        3: {"A": 4, "B": 3, "C": 3, "D": 3, "E": 4}}


def trim_input(spark):
    rows = []
    for g, values in TRIM.items():
        for i, v in enumerate(values):
            month = "Last 30 Days" if (g == "D" and i == 2) else f"{labels.MONTH_NAMES[i]} 2020"
            rows.append((1, g, month, None if v is None else float(v), 1))
    rows.append((9, None, "January 2020", 900.0, 1))  # a nameless row belongs to no series
    return spark.createDataFrame(rows, schemas.RAW_HISTORY)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_trimming_keeps_the_suffix_from_the_first_run(spark, k):
    flags = cleaning.trim_flags(trim_input(spark), 500.0, k)
    kept = {r.game_name: r["count"] for r in flags.where("kept").groupBy("game_name").count().collect()}
    assert kept == KEPT[k]
    ranks = flags.groupBy("game_name").agg(F.min(F.when(F.col("kept"), F.col("rn"))).alias("first"),
                                           F.count_if(~F.col("kept")).alias("dropped")).collect()
    assert all(r.first == r.dropped + 1 for r in ranks)


def test_trimming_is_idempotent(spark):
    once = cleaning.trim_leading_noise(trim_input(spark), 500.0, 2)
    twice = cleaning.trim_leading_noise(once.drop("date"), 500.0, 2)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_cleaning_report_total(spark):
    report = cleaning.cleaning_report(cleaning.trim_flags(trim_input(spark), 500.0, 2)).collect()
    total = [r for r in report if r.is_total][0]
    assert (total.game_name, total.rows_before, total.rows_after) == (None, 23, 17)
    assert sum(r.rows_removed for r in report if not r.is_total) == total.rows_removed


def views_input(spark):
    games = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")], "appid long, game_name string")
    hist = [(1, "November 2012", 100, 150), (1, "December 2012", 200, 300), (1, "January 2013", 600, 900),
            (2, "November 2013", 40, 70), (2, "December 2013", 60, 80), (3, "February 2013", 10, 20),
            (3, "March 2013", 30, 45), (9, "January 2013", 5, 9)]
    trimmed = spark.createDataFrame([(a, "x", m, float(v), p, None) for a, m, v, p in hist],
                                    "appid long, game_name string, month string, avg_players double, "
                                    "peak_players long, date date")
    fact = loading.player_history(trimmed, dt.date(2027, 1, 1))
    return games, fact, loading.history_with_names(fact, games)


def test_views_on_small_tables(spark):
    games, fact, named = views_input(spark)
    assert named.count() == 7
    latest = {(r.game_name, r.avg_players) for r in loading.latest_player_data(named).collect()}
    assert latest == {("Alpha", 600.0), ("Beta", 60.0), ("Gamma", 30.0)}
    literal = {(r.game_name, r.avg_players) for r in loading.latest_player_data_literal(named).collect()}
    assert literal == {("Beta", 60.0), ("Gamma", 30.0)}
    top = {r.game_name: (r.avg_avg_players, r.max_peak_players, r.months_tracked)
           for r in loading.top_games_avg(named).collect()}
    assert top == {"Alpha": (300.0, 900, 3), "Beta": (50.0, 80, 2), "Gamma": (20.0, 45, 2)}
    yearly = {(r.game_name, r.year): (r.avg_players_year, r.peak_players_year)
              for r in loading.yearly_trends(named).collect()}
    assert yearly == {("Alpha", 2012): (150.0, 300), ("Alpha", 2013): (600.0, 900),
                      ("Beta", 2013): (50.0, 80), ("Gamma", 2013): (20.0, 45)}
    summary = loading.database_summary(games, fact).collect()[0]
    assert tuple(summary) == (4, 8, 2012, 2013)
    cohort = loading.cohort_history(named, 2012).collect()
    assert sorted(r.month for r in cohort) == ["December 2012", "January 2013", "November 2012"]


def test_current_history_tie_rules(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "b", "May 2020", 10.0, 5, 1, t), (1, "a", "May 2020", 10.0, 5, 1, t),   # name decides: smaller
        (2, "x", "May 2020", None, 5, 1, t), (2, "x", "May 2020", 3.0, 5, 1, t),    # NULL average loses
        (3, "x", "May 2020", 1.0, 1, 2, t), (3, "x", "May 2020", 9.0, 9, 1, t),     # larger run wins
        (4, "x", "May 2020", 1.0, 1, 1, t + dt.timedelta(1)), (4, "x", "May 2020", 9.0, 9, 9, t),
        (5, "x", None, 1.0, 1, 1, t),
    ]
    df = spark.createDataFrame(rows, schemas.HISTORY_EXPORTS)
    got = {r.appid: (r.game_name, r.avg_players, r.run_id) for r in ops.current_history(df).collect()}
    assert got == {1: ("a", 10.0, 1), 2: ("x", 3.0, 1), 3: ("x", 1.0, 2), 4: ("x", 1.0, 1)}
