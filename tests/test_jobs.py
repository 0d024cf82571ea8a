import os
import tempfile

from pyspark.sql import functions as F

from trendline.operators import exports as ops
from trendline.plans import exports as export_plans
from trendline.plans import history
from trendline.sources import schemas, tables
from trendline.sources.tables import read_table


def same(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    ex = read_table(spark, odd_dir, "history_exports").withColumn("part", F.abs(F.hash("fetched_at")) % 3)
    for part in (2, 0, 1):
        export_plans.upsert_current_history(spark, store, ex.where(F.col("part") == part).drop("part"))
    again = export_plans.upsert_current_history(spark, store, ex.where(F.col("part") == 0).drop("part"))
    assert same(ops.current_history(ex.drop("part")), again)


def test_quarantine_split_covers_the_input(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="quarantine-")
    parts = export_plans.split_exports(spark, odd_dir, out)
    total = read_table(spark, odd_dir, "history_exports").count()
    assert parts["accepted"].count() + parts["quarantined"].count() == total
    assert parts["quarantined"].where(F.size("reasons") == 0).count() == 0


def test_csv_round_trip_keeps_the_panel(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    raw = read_table(spark, odd_dir, "history_exports").select(*schemas.RAW_COLUMNS)
    tables.write_csv(raw, path)
    back = tables.read_csv(spark, path)
    # Names are written as-is; an empty name reads back as NULL, as CSV cannot tell them apart.
    expected = raw.withColumn("game_name", F.when(F.col("game_name") != "", F.col("game_name")))
    assert same(expected, back)


def test_load_job_writes_tables_and_views(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-")
    panel = history.Panel(spark, odd_dir)
    first = history.load_tables(panel, out)
    rows = first["player_history"].count()
    second = history.load_tables(panel, out)
    assert second["player_history"].count() == rows
    assert os.path.isdir(os.path.join(out, "player_history", "year=2020"))
    top = spark.sql("SELECT * FROM top_games_avg").count()
    assert top == history.top_games_avg(spark, odd_dir).count()
    assert spark.sql("SELECT count(*) FROM latest_player_data").collect()[0][0] > 0


def test_load_job_accepts_an_empty_history(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-empty-")
    empty = read_table(spark, odd_dir, "history_exports").limit(0)
    loaded = history.load_tables(history.Panel(spark, odd_dir, exports=empty), out)
    summary = history.loading.database_summary(loaded["games"], loaded["player_history"]).first()
    assert tuple(summary) == (0, 0, None, None)


def test_raw_and_trimmed_csv_files_load_alike(spark, sf_small):
    out = tempfile.mkdtemp(prefix="csv-load-")
    panel = history.Panel(spark, sf_small)
    tables.write_csv(panel.current.select(*schemas.RAW_COLUMNS), f"{out}/raw.csv")
    tables.write_csv(panel.trimmed.select(*schemas.RAW_COLUMNS), f"{out}/trimmed.csv")
    raw = history.load_csv(spark, f"{out}/raw.csv", f"{out}/a")
    assert same(raw["player_history"], panel.fact) and same(raw["games"], panel.games)
    trimmed = history.load_csv(spark, f"{out}/trimmed.csv", f"{out}/b")
    assert same(trimmed["player_history"], panel.fact) and same(trimmed["games"], panel.games)


def test_trends_of_chosen_games(spark, sf_small):
    every = history.chart_game_trends(spark, sf_small)
    names = [r.game_name for r in every.select("game_name").distinct().orderBy("game_name").limit(2).collect()]
    chosen = history.chart_game_trends(spark, sf_small, games=names)
    assert same(chosen, every.where(F.col("game_name").isin(names))) and chosen.count()
