"""Rankings, reports, chosen trends and resumed runs against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.operators import ranking, reports
from trendline.plans import history
from trendline.sources.tables import read_table


def plain_ranking(rows):
    months = defaultdict(dict)
    for r in rows:
        if r.date is None or r.avg_players is None or r.avg_players != r.avg_players:
            continue
        key = (r.fetched_at, r.run_id, r.avg_players)
        old = months[r.date].get(r.appid)
        if old is None or key > old[0] or (key == old[0] and (r.game_name is None, r.game_name or "") < (old[1] is None, old[1] or "")):
            months[r.date][r.appid] = (key, r.game_name, r.avg_players)
    place = {(d, a): 1 + sum(o[2] > g[2] for o in games.values()) for d, games in months.items() for a, g in games.items()}
    before = {d: (d - dt.timedelta(days=1)).replace(day=1) for d in months}
    return {(d, a, g[1], g[2], place[d, a], place.get((before[d], a))) for d, games in months.items() for a, g in games.items()}


@pytest.mark.parametrize("size", ["odd_dir", "sf_small"])
def test_monthly_ranking(spark, request, size):
    folder = request.getfixturevalue(size)
    current = history.Panel(spark, folder).current.withColumn("date", labels.label_to_date("month")).collect()
    got = history.monthly_ranking(spark, folder).collect()
    assert len(got) == len({(r.date, r.appid) for r in got}) and set(map(tuple, got)) == plain_ranking(current)


def test_ties_share_a_place_across_ranges(spark):
    rows = [(dt.date(2025, m, 1), a, f"g{a}", float(a // 7)) for m in (1, 2, 4) for a in range(500)]
    got = ranking.monthly_ranking(spark.createDataFrame(rows, "date date, appid long, game_name string, avg_players double")).collect()
    for r in got:
        place = 1 + sum(a // 7 > r.avg_players for a in range(500))
        assert (r.place, r.prev_place) == (place, place if r.date.month == 2 else None)


def test_figures_round_halves_to_the_even_neighbour(spark):
    values = [2.5, 3.5, 0.5, 610000.0, 1234567.5, None]
    rows = spark.createDataFrame(enumerate(values), "i int, x double").select("i", reports.grouped(F.col("x")).alias("s"))
    assert [r.s for r in rows.orderBy("i").collect()] == ["2", "4", "0", "610,000", "1,234,568", "None"]


def test_database_report(spark, odd_dir):
    s = history.database_summary(spark, odd_dir).first()
    top = history.top_latest_games(spark, odd_dir).orderBy("place").collect()
    want = [f"Total games: {s.games}", f"Total player records: {s.records}", f"Date range: {s.min_year} - {s.max_year}",
            *(f"{r.place}. {r.game_name}: {r.avg_players:,.0f} avg players" for r in top)]
    got = history.database_report(spark, odd_dir).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == list(enumerate(want, 1)) and len(top) == 5
    nothing = reports.database_report(spark.sql("SELECT 0L games, 0L records, CAST(NULL AS INT) min_year, CAST(NULL AS INT) max_year"),
                                      history.top_latest_games(spark, odd_dir).limit(0))
    assert [r.text for r in nothing.collect()][2] == "Date range: None - None"


def test_trends_of_the_watchlist(spark, odd_dir):
    names = {r.game_name for r in read_table(spark, odd_dir, "watchlist").collect()}
    every = history.chart_game_trends(spark, odd_dir)
    got = history.chart_chosen_games(spark, odd_dir)
    assert {r.game_name for r in got.select("game_name").distinct().collect()} == names
    with_data = sorted(map(repr, got.where("has_data").drop("has_data").collect()))
    assert with_data == sorted(map(repr, every.where(F.col("game_name").isin(list(names))).collect())) and with_data
    for r in got.where("NOT has_data").collect():
        assert set(r[2:]) == {None}
    assert history.chart_chosen_games(spark, odd_dir, games=["no such game", "no such game", ""]).count() == 2
