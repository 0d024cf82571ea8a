import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.operators import backtest as bt
from trendline.operators import diagnostics as diag
from trendline.operators import features as feat
from trendline.operators import models
from trendline.plans import forecasting as plans
from trendline.plans.history import Panel

NAMED = T.StructType([
    T.StructField("game_name", T.StringType()), T.StructField("appid", T.LongType()),
    T.StructField("month", T.StringType()), T.StructField("avg_players", T.DoubleType()),
    T.StructField("peak_players", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()), T.StructField("date", T.DateType()),
])


def linear_series(spark, values, name="S", start=dt.date(2020, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        y, m = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
        rows.append((name, 1, f"M{i}", float(v), int(v), y, m, dt.date(y, m, 1)))
    return spark.createDataFrame(rows, NAMED)


def test_feature_table_and_split_on_linear_series(spark):
    f = feat.feature_table(linear_series(spark, range(10, 150, 10)))
    rows = f.orderBy("row_no").collect()
    assert len(rows) == 11
    first = rows[0]
    assert (first.date, first.avg_players, first.lag1, first.lag2, first.ma3, first.month_num) == \
        (dt.date(2020, 4, 1), 40.0, 30.0, 20.0, 20.0, 4)
    split = {r.row_no: r.split for r in feat.with_split(f).collect()}
    assert [split[i] for i in range(1, 12)] == ["train"] * 3 + ["val"] * 6 + ["test"] * 2


def test_fits_on_linear_series(spark):
    train = feat.with_split(feat.feature_table(linear_series(spark, range(10, 150, 10)))).where("split = 'train'")
    lag1 = models.fit(train, models.LAG1_OLS).collect()[0]
    assert lag1.coef[0] == pytest.approx(1.0) and lag1.intercept == pytest.approx(10.0)
    ridge = models.fit(train, models.ModelSpec("r", ("lag1",), 10.0, True)).collect()[0]
    assert ridge.coef[0] == pytest.approx(3 / 13) and ridge.intercept == pytest.approx(40.769231)
    full = models.fit(train, models.FULL_OLS).collect()[0]
    # Collinear features: the minimum-norm weights of the centred problem.
    X = np.array([[30, 20, 20, 4], [40, 30, 30, 5], [50, 40, 40, 6]], float)
    y = np.array([40, 50, 60], float)
    w = np.linalg.pinv(X - X.mean(0)) @ (y - y.mean())
    assert np.allclose(full.coef, w) and full.intercept == pytest.approx(y.mean() - X.mean(0) @ w)


def test_backtest_on_linear_series(spark):
    f = feat.feature_table(linear_series(spark, range(10, 150, 10)))
    spec = bt.BacktestSpec(1, "lag1_ols", ("lag1",), 3, 0.0, False, 3)
    folds = bt.backtest_folds(f, [spec])
    summary = bt.backtest_summary(folds, [spec]).collect()[0]
    assert summary.folds == 8 and summary.mae == pytest.approx(0.0, abs=1e-9)
    assert summary.improvement == pytest.approx(100.0)
    assert bt.backtest_folds(f, [bt.BacktestSpec(2, "lag1_ols", ("lag1",), 2, 0.0, False, 3)]).count() == 0


def test_error_metrics_count_zero_actuals(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 10.0), (200.0, 180.0), (400.0, 400.0)], "y double, pred double")
    r = df.agg(*models.error_aggregates(F.col("y"), F.col("pred"))).collect()[0]
    assert (r.mae, round(r.rmse, 6), r.mape) == (10.0, 12.247449, 5.0)


def test_acf_pacf_on_short_series(spark):
    train = spark.createDataFrame([("S", i, float(i)) for i in range(1, 9)], "game_name string, row_no int, avg_players double")
    arrays = diag.correlogram_arrays(train)
    acf = {r.lag: r.acf for r in diag.autocorrelation(arrays).collect()}
    pacf = {r.lag: r.pacf for r in diag.partial_autocorrelation(arrays).collect()}
    assert sorted(acf) == list(range(8)) and sorted(pacf) == [0, 1, 2, 3]
    assert [round(acf[k], 6) for k in (1, 2, 3)] == [0.625, 0.27381, -0.029762]
    assert [round(pacf[k], 6) for k in (1, 2, 3)] == [0.625, -0.191697, -0.194022]


def test_constant_series_gives_nulls(spark):
    const = linear_series(spark, [50] * 20)
    train = feat.with_split(feat.feature_table(const)).where("split = 'train'")
    arrays = diag.correlogram_arrays(train)
    assert all(r.acf is None for r in diag.autocorrelation(arrays).collect())
    assert all(r.pacf is None for r in diag.partial_autocorrelation(arrays).collect())
    corr = diag.feature_correlation(train).collect()
    assert all(r.corr is None for r in corr if r.var_a != "month_num" and r.var_b != "month_num")
    f = feat.feature_table(const)
    s = bt.backtest_summary(bt.backtest_folds(f, [bt.SEASONAL_24]), [bt.SEASONAL_24]).collect()
    assert all(r.improvement is None for r in s)


@pytest.mark.parametrize("value", [0.1, 1234.57])
def test_constant_fractions_have_no_autocorrelation(spark, value):
    train = spark.createDataFrame([("S", i, value) for i in range(1, 31)], "game_name string, row_no int, avg_players double")
    arrays = diag.correlogram_arrays(train)
    assert {r.acf for r in diag.autocorrelation(arrays).collect()} == {None}
    assert {r.pacf for r in diag.partial_autocorrelation(arrays).collect()} == {None}


def test_no_specifications_give_no_folds(spark):
    features = feat.feature_table(linear_series(spark, range(1, 40)))
    some, none = bt.backtest_folds(features, [bt.SEASONAL_24]), bt.backtest_folds(features, [])
    assert none.count() == 0 and none.dtypes == some.dtypes
    assert bt.backtest_summary(none, []).count() == 0


def _series(rows, cols):
    out = {}
    for r in rows:
        out.setdefault(r.game_name, []).append([getattr(r, c) for c in cols])
    return {k: np.array(v, float) for k, v in out.items()}


@pytest.mark.parametrize("spec", [models.FULL_OLS, models.LAG1_OLS, models.SEASONAL_OLS, models.SEASONAL_RIDGE],
                         ids=lambda s: s.model_name)
def test_fits_match_numpy(spark, odd_dir, spec):
    train = plans.train_rows(Panel(spark, odd_dir))
    data = _series(train.collect(), list(spec.features) + ["avg_players"])
    fits = {r.game_name: r for r in models.fit(train, spec).collect()}
    assert set(fits) == set(data)
    for name, m in data.items():
        X, y = m[:, :-1], m[:, -1]
        mx, sx = X.mean(0), X.std(0)
        if spec.alpha:
            keep = sx > 0
            Z = np.where(keep, (X - mx) / np.where(keep, sx, 1), 0)
            beta = np.linalg.solve(Z.T @ Z + spec.alpha * np.eye(X.shape[1]), Z.T @ (y - y.mean()))
            w = np.where(keep, beta / np.where(keep, sx, 1), 0)
        else:
            w = np.linalg.lstsq(X - mx, y - y.mean(), rcond=None)[0]
        got = fits[name]
        pred_np = X @ w + (y.mean() - mx @ w)
        pred_sp = X @ np.array(got.coef) + got.intercept
        assert got.n_rows == len(y)
        assert np.allclose(pred_sp, pred_np, rtol=1e-6, atol=1e-6 * max(1.0, np.abs(y).max()))


def test_condition_number_matches_svd(spark, odd_dir):
    train = plans.train_rows(Panel(spark, odd_dir))
    data = _series(train.collect(), diag.COND_VARS)
    got = {r.game_name: r for r in diag.condition_number(train).collect()}
    for name, X in data.items():
        s = np.linalg.svd(X, compute_uv=False)
        s = np.concatenate([s, np.zeros(4 - len(s))])
        true = math.inf if s.min() == 0 else s.max() / s.min()
        c = got[name].cond
        if true >= 1e7:
            assert c >= 1e7
        else:
            assert c == pytest.approx(true, rel=1e-4)


def test_custom_estimator_agrees_with_seasonal_backtest(spark, odd_dir):
    f = plans.features_of(Panel(spark, odd_dir))
    native = {(r.game_name, r.row_no): r for r in bt.backtest_folds(f, [bt.SEASONAL_24]).collect()}
    custom = {(r.game_name, r.row_no): r for r in bt.backtest_custom_estimator(f).collect()}
    assert set(native) == set(custom) and native
    for k, r in native.items():
        assert r.pred == pytest.approx(custom[k].pred, rel=1e-6, abs=1e-6)
        assert (r.y, r.naive) == (custom[k].y, custom[k].naive)


def test_backtest_never_uses_future_rows(spark, odd_dir):
    f = plans.features_of(Panel(spark, odd_dir))
    base = {(r.game_name, r.row_no): r.pred for r in bt.backtest_folds(f, [bt.SEASONAL_24]).collect()}
    cut = 40
    changed = f.withColumn("avg_players", F.when(F.col("row_no") > cut, F.col("avg_players") * 3)
                           .otherwise(F.col("avg_players")))
    again = {(r.game_name, r.row_no): r.pred for r in bt.backtest_folds(changed, [bt.SEASONAL_24]).collect()}
    for k, p in base.items():
        if k[1] <= cut:
            assert again[k] == pytest.approx(p, rel=1e-9, abs=1e-9)


SQL_NAMES = ["feature_table", "chronological_split", "split_summary", "missing_value_audit", "sliding_folds",
             "autocorrelation", "naive_forecast_scores", "ols_lag1"]


@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    from tests.oracle import assert_same, duck
    df = getattr(plans, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), getattr(plans, name.upper() + "_SQL"))
