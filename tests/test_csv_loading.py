"""CSV files of crawler runs: text survives, runs stay apart, and raw and trimmed files load alike."""

import tempfile
from collections import defaultdict

import pytest

from trendline.functions import labels
from trendline.operators import loading
from trendline.plans import csv_loading, history
from trendline.sources import schemas, tables

NAMES = ["a,b", 'say "hi"', '"', "back\\slash", "ends\\", '\\"', "line\nbreak", "cr\rx", "crlf\r\nx", " outer  ", "\ttab", "#x", "日本 é",
         "NaN", "null", "\n", ",", "x" * 5000]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_text_survives(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/files"
    rows = [(1, name, "July 2025", 1.5, 2) for name in NAMES]
    odd = [(2, "", None, float("nan"), None), (None, None, None, None, None)]
    tables.write_csv(spark.createDataFrame(rows + odd, schemas.RAW_HISTORY).coalesce(1), path)
    want = spark.createDataFrame([*rows, (2, None, None, None, None), odd[1]], schemas.RAW_HISTORY)
    assert rows_of(tables.read_csv(spark, path)) == rows_of(want)


def plain_load(rows):
    """Each run trimmed on its own by a loop over its series."""
    series = defaultdict(list)
    for r in rows:
        name = r.game_name or None
        if name is not None:
            avg = None if r.avg_players is None or r.avg_players != r.avg_players else r.avg_players
            series[r.run_id, name].append((r.date, r.month or None, r.appid, avg, r.peak_players))
    out = []
    for (run, name), own in series.items():
        own.sort(key=lambda r: tuple((v is None, v) if v is not None else (True, 0) for v in r))
        good = [r[3] is not None and r[3] >= 500 for r in own]
        start = next((i for i in range(len(own) - 1) if good[i] and good[i + 1]), 0)
        out += [(run, name, appid, month, avg, peak, date) for date, month, appid, avg, peak in own[start:]]
    return out


@pytest.mark.parametrize("size", ["odd_dir", "sf_small"])
def test_runs_are_trimmed_on_their_own(spark, request, size):
    folder = request.getfixturevalue(size)
    exports = tables.read_table(spark, folder, "history_exports").withColumn("date", labels.label_to_date("month"))
    kept = plain_load(exports.collect())
    names = defaultdict(set)
    for run, name, appid, *_ in kept:
        names[run, appid].add(name)
    got = csv_loading.csv_to_tables(spark, folder).collect()
    want = [(run, name, appid, month, avg, peak, date) for run, _, appid, month, avg, peak, date in kept for name in names[run, appid]]
    parts = {(r.month, r.year, r.month_num) for r in got}
    loaded = {month for month, year, _ in parts if year is not None}
    assert sorted(((r.run_id, r.game_name, r.appid, r.month, r.avg_players, r.peak_players, r.date) for r in got), key=repr) == sorted(
        (r for r in want if r[3] in loaded), key=repr)
    missing = spark.createDataFrame([(r[3],) for r in want if r[3] not in loaded], "month string").distinct()
    assert missing.where(labels.label_to_parts("month", history.AS_OF)[0].isNotNull()).isEmpty()


def test_trimmed_files_load_like_raw_ones_and_reloading_adds_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="csv-load-")
    exports = tables.read_table(spark, odd_dir, "history_exports")
    csv_loading.write_run_csv(exports.select("run_id", *schemas.RAW_COLUMNS), f"{out}/raw")
    first = csv_loading.load_runs(spark, f"{out}/raw", f"{out}/a")
    want = {name: rows_of(df) for name, df in first.items()}
    assert want["player_history"]
    csv_loading.load_runs(spark, f"{out}/raw", f"{out}/a")
    again = csv_loading.load_runs(spark, f"{out}/a/cleaned", f"{out}/b")
    for name in want:
        assert rows_of(spark.read.parquet(f"{out}/a/{name}")) == want[name] == rows_of(again[name])
    named = loading.history_with_names(again["player_history"], again["games"], csv_loading.RUN)
    assert rows_of(spark.table("top_games_avg")) == rows_of(loading.top_games_avg(named, csv_loading.RUN))
    assert spark.table("latest_player_data").columns[0] == "run_id"


def test_labels_are_parsed_once_for_each_row(spark):
    rows = spark.range(3).selectExpr("id AS appid", "'A' AS game_name", "concat('July ', 2020 + id) AS month", "1.0 AS avg_players",
                                     "2 AS peak_players", "CAST(NULL AS date) AS date")
    facts = loading.player_history(rows, history.AS_OF)
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert sum(labels.LAST_30_DAYS in line for line in plan.splitlines()) == 1
    assert sorted((r.year, r.month_num) for r in facts.collect()) == [(2020, 7), (2021, 7), (2022, 7)]


def test_many_folders_are_listed_by_few_tasks(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/runs"
    rows = spark.range(60).selectExpr("id AS run_id", "id AS appid", "'A' AS game_name", "'July 2025' AS month", "1.0D AS avg_players",
                                      "id AS peak_players")
    csv_loading.write_run_csv(rows, path)
    context = spark.sparkContext
    context.setJobGroup("listing", "list the folders")
    found = tables.read_csv(spark, path, schemas.RUN_CSV)
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert found.count() == 60
