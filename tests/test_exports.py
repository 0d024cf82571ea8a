import pytest
from pyspark.sql import functions as F

from trendline.plans import exports as plans
from tests.oracle import assert_same, duck

CASES = [
    ("current_history", plans.CURRENT_HISTORY_SQL),
    ("export_quarantine", plans.EXPORT_QUARANTINE_SQL),
    ("duplicate_export_rows", plans.DUPLICATE_EXPORT_ROWS_SQL),
    ("history_revisions", plans.HISTORY_REVISIONS_SQL),
    ("export_run_summary", plans.EXPORT_RUN_SUMMARY_SQL),
    ("renamed_games", plans.RENAMED_GAMES_SQL),
    ("shared_names", plans.SHARED_NAMES_SQL),
    ("records_per_game", plans.RECORDS_PER_GAME_SQL),
    ("top_games_by_records", plans.TOP_GAMES_BY_RECORDS_SQL),
    ("distinct_games", plans.DISTINCT_GAMES_SQL),
    ("month_label_dates", plans.MONTH_LABEL_DATES_SQL),
    ("month_label_parts", plans.MONTH_LABEL_PARTS_SQL),
    ("label_parse_disagreements", plans.LABEL_PARSE_DISAGREEMENTS_SQL),
    ("watchlist_history", plans.WATCHLIST_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(plans, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), sql)


def test_approx_games_within_bounds(spark, odd_dir):
    got = {r.fetch_month: r.games for r in plans.approx_fetched_games_by_month(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        "SELECT CAST(date_trunc('month', fetched_at) AS DATE), count(DISTINCT appid) "
        "FROM history_exports GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    import math
    con = duck(odd_dir)
    values = {}
    for name, v in con.execute(
            f"SELECT game_name, avg_players FROM ({plans.CURRENT_HISTORY_SQL}) "
            "WHERE game_name IS NOT NULL AND avg_players IS NOT NULL AND NOT isnan(avg_players)").fetchall():
        values.setdefault(name, []).append(v)
    got = plans.approx_player_quantiles(spark, odd_dir).collect()
    assert {r.game_name for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.game_name])
        n = len(vs)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_quarantine_and_accepted_partition_the_input(spark, odd_dir):
    from trendline.operators import exports as ops
    from trendline.sources.tables import read_table
    ex = read_table(spark, odd_dir, "history_exports")
    assert ops.export_quarantine(ex).count() + ops.accepted_exports(ex).count() == ex.count()


def test_current_history_ignores_arrival_order_and_replay(spark, odd_dir):
    from trendline.operators import exports as ops
    from trendline.sources.tables import read_table
    ex = read_table(spark, odd_dir, "history_exports")
    base = ops.current_history(ex)
    shuffled = ops.current_history(ex.orderBy(F.rand(7)).repartition(7))
    replayed = ops.merge_into_current(base, ex.limit(500))
    cols = base.columns
    assert base.exceptAll(shuffled.select(cols)).count() == 0
    assert shuffled.count() == base.count()
    assert base.exceptAll(replayed.select(cols)).count() == 0
    assert replayed.count() == base.count()


@pytest.mark.parametrize("seconds", [1, 3600, 86_400 * 45, 10 ** 9])
def test_revisions_do_not_depend_on_bucket_width(spark, odd_dir, seconds):
    from trendline.operators import exports as ops
    from trendline.sources.tables import read_table
    ex = read_table(spark, odd_dir, "history_exports")
    base = ops.history_revisions(ex)
    other = ops.history_revisions(ex, bucket_seconds=seconds)
    assert base.count() == other.count() and base.exceptAll(other).count() == 0


def test_revisions_shuffle_each_row_once(spark, capsys):
    from trendline.operators import exports as ops
    from trendline.sources import schemas
    ops.history_revisions(spark.createDataFrame([], schemas.HISTORY_EXPORTS)).explain()
    shuffles = capsys.readouterr().out.count("Exchange hashpartitioning")
    assert shuffles <= 3  # the rows, listed for either use of them, and one summary row for each bucket
