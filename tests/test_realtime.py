"""Real-time forecasts against the whole chain run on the rows fetched by each day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendline.operators import backtest as bt
from trendline.operators import choice, realtime
from trendline.plans import forecasting
from trendline.plans.history import AS_OF, Panel
from trendline.sources.tables import read_table


def test_equals_the_chain_on_rows_fetched_by_then(spark, sf_small, tmp_path):
    exports = read_table(spark, sf_small, "history_exports")
    rows = forecasting.write_real_time_backtest(Panel(spark, sf_small), str(tmp_path)).collect()
    assert len({(r.date, r.game_name) for r in rows}) == len(rows) > 0
    days = sorted({r.date for r in rows})
    for day in {days[0], days[len(days) // 2], days[-1]}:
        known = Panel(spark, sf_small, exports=exports.where(F.col("fetched_at") < F.lit(dt.datetime.combine(day, dt.time()))))
        months = choice.with_next_month(forecasting.features_of(known))
        folds = bt.backtest_folds(months, [bt.SEASONAL_24]).where(F.col("y").isNull() & (F.col("date") == F.lit(day)))
        want = {r.game_name: (r.pred, r.naive) for r in folds.collect()}
        got = {r.game_name: (r.pred, r.naive) for r in rows if r.date == day}
        assert set(got) == set(want)
        assert all(got[g] == pytest.approx(want[g], rel=1e-6, abs=1e-4) for g in want)
    current = {(r.appid, r.month): r for r in Panel(spark, sf_small).current.collect()}
    for r in rows:
        later = current.get((r.appid, r.date.strftime("%B %Y")))
        ended = dt.datetime.combine((r.date + dt.timedelta(32)).replace(day=1), dt.time())
        assert r.y == (later.avg_players if later and later.fetched_at >= ended else None)
    known = [r for r in rows if r.y is not None]
    errors = spark.read.parquet(str(tmp_path / "real_time_errors")).first()
    assert errors.forecasts == len(known) > 0
    assert errors.mae == pytest.approx(sum(abs(r.y - r.pred) for r in known) / len(known))


def test_no_exports(spark, sf_small):
    nothing = read_table(spark, sf_small, "history_exports").limit(0)
    assert realtime.real_time_forecasts(nothing, AS_OF, 500.0, 2).count() == 0
