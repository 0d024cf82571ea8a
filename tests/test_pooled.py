"""The model of all games: stored forecasts, their quality and what they depend on."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trendline.operators import pooled
from trendline.plans import forecasting
from trendline.plans.history import Panel


@pytest.mark.parametrize("size", ["odd_dir", "sf_small"])
def test_better_than_last_month(spark, request, size, tmp_path):
    folder = request.getfixturevalue(size)
    got = forecasting.write_pooled_forecasts(Panel(spark, folder), str(tmp_path)).collect()
    split = forecasting.shared_split_features(Panel(spark, folder))
    tested = split.where("split = 'test'").collect()
    assert sorted((r.game_name, r.row_no, r.y, r.naive) for r in got) == \
        sorted((r.game_name, r.row_no, r.avg_players, r.lag1) for r in tested)
    assert all(math.isfinite(r.pred) and r.pred > 0 for r in got)
    errors = [(abs(math.log(r.pred / r.y)), abs(math.log(r.naive / r.y))) for r in got if r.y > 0 and r.naive > 0]
    assert sum(e[0] for e in errors) <= 0.95 * sum(e[1] for e in errors)
    ahead = spark.read.parquet(str(tmp_path / "pooled_next_month"))
    assert ahead.count() == split.select("game_name").distinct().count() == ahead.where("pred > 0").count()
    again = PipelineModel.load(str(tmp_path / "pooled_model")).transform(
        split.where("split = 'test'").withColumns({"avg_players": F.lit(-1.0), "game_name": F.concat(F.lit("x"), "game_name")}))
    assert {(r.game_name, r.row_no, r.pred) for r in again.collect()} == {("x" + r.game_name, r.row_no, r.pred) for r in got}


def test_without_training_rows(spark):
    rows = spark.createDataFrame([(5.0, 7.0, 8.0, 9.0, 3), (5.0, 0.0, 8.0, 9.0, 3)],
                                 "avg_players double, lag1 double, lag2 double, ma3 double, month_num int")
    assert [r.pred for r in pooled.fit(rows.limit(0)).transform(rows).collect()] == [7.0, 1.0]
    assert pooled.fit(rows).transform(rows).where("pred > 0").count() == 2
