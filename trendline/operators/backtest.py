"""Sliding-window backtests: refit for every fold, predict one step ahead.

A fold is a feature row ``t`` with ``window`` earlier rows; its training frame
is rows ``t - window .. t - 1``. Instead of one fit per fold, the moments of
every frame come from window aggregates over ``rowsBetween(-window, -1)``, all
frames of all specifications in a single sort of each series. One explode then
turns each row into one candidate fold per specification, and one batched
solve handles every fold of every specification.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.operators import linalg, models

KEY = "game_name"
TARGET = "avg_players"

# Functions and classes of this module travel to executors by value, so the
# default estimator works without installing the package on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BacktestSpec:
    """One backtest configuration, as a row of the model specification table."""
    spec_id: int
    model_name: str
    features: tuple[str, ...]
    window: int
    alpha: float = 0.0
    standardize: bool = False
    min_rows: int = 1


SEASONAL_24 = BacktestSpec(0, "seasonal_ols", ("lag1", "month_sin", "month_cos"), 24, 0.0, False, 1)


def specs_from_table(specs: DataFrame) -> list[BacktestSpec]:
    """Read the model specification table into the driver.

    The table is configuration of fixed, small size; the window lengths must
    be known when the plan is built, because row frames take literal bounds.
    """
    return [BacktestSpec(r.spec_id, r.model_name, tuple(r.features), r.window, float(r.alpha),
                         bool(r.standardize), int(r.min_rows)) for r in specs.collect()]


def backtest_folds(features: DataFrame, specs: list[BacktestSpec], key: str = KEY,
                   target: str = TARGET) -> DataFrame:
    """Fold rows for every spec: spec_id, key, row_no, date, y, pred, naive; no rows without specs."""
    if not specs:
        return features.filter(F.lit(False)).select(
            F.lit(0).alias("spec_id"), key, "row_no", "date", F.col(target).alias("y"),
            F.lit(None).cast("double").alias("pred"), F.col("lag1").alias("naive"))
    p_max = max(len(s.features) for s in specs)
    combos = sorted({(s.window, s.features) for s in specs})
    combo_id = {c: i for i, c in enumerate(combos)}
    order = Window.partitionBy(key).orderBy("row_no")
    moment_cols = []
    for (window, feats), i in combo_id.items():
        frame = order.rowsBetween(-window, -1)
        moment_cols += models.moment_aggregates(list(feats), target, over=frame, prefix=f"k{i}_")
    used = sorted({f for s in specs for f in s.features})
    base = features.select(key, "row_no", "date", target, "lag1", *[f for f in used if f != "lag1"],
                           *moment_cols)

    names = models.moment_names(p_max, "m_")
    fold_structs = []
    for s in specs:
        i = combo_id[(s.window, s.features)]
        p = len(s.features)
        src = dict(zip(models.moment_names(p, "m_"), models.moment_names(p, f"k{i}_")))
        fields = [(F.col(src[n]) if n in src else F.lit(0.0)).cast("double").alias(n) for n in names]
        xs = [(F.col(s.features[j]) if j < p else F.lit(0.0)).cast("double").alias(f"x{j}")
              for j in range(p_max)]
        row_ok = F.lit(True)
        for f in s.features:
            row_ok = row_ok & F.col(f).isNotNull()
        valid = ((F.col("row_no") > s.window) & (F.col(f"k{i}_n") >= max(s.min_rows, 1)) & row_ok)
        fold_structs.append(F.when(valid, F.struct(
            F.lit(s.spec_id).alias("spec_id"), *fields, *xs,
            F.lit(float(s.alpha)).alias("alpha"), F.lit(bool(s.standardize)).alias("standardize"))))
    folds = (base.select(key, "row_no", "date", F.col(target).alias("y"), F.col("lag1").alias("naive"),
                         F.explode(F.filter(F.array(*fold_structs), lambda c: c.isNotNull())).alias("s"))
             .select(key, "row_no", "date", "y", "naive", "s.*"))
    solved = models.solve_from_moments(folds, p_max, F.col("alpha"), F.col("standardize"))
    pred = F.col("intercept") + sum((F.col("coef")[j] * F.col(f"x{j}") for j in range(p_max)), F.lit(0.0))
    return solved.select(F.col("spec_id").cast("int").alias("spec_id"), key, "row_no", "date", "y",
                         pred.alias("pred"), "naive")


def backtest_summary(folds: DataFrame, specs: list[BacktestSpec], key: str = KEY) -> DataFrame:
    """Per spec and series: folds, model and baseline errors, MAE improvement."""
    agg = folds.groupBy("spec_id", key).agg(
        F.count(F.lit(1)).alias("folds"),
        *models.error_aggregates(F.col("y"), F.col("pred")),
        *models.error_aggregates(F.col("y"), F.col("naive"), prefix="naive_"))
    spark = folds.sparkSession
    spec_rows = spark.createDataFrame(
        [(s.spec_id, s.model_name, s.window) for s in specs],
        T.StructType([T.StructField("spec_id", T.IntegerType()), T.StructField("model_name", T.StringType()),
                      T.StructField("window", T.IntegerType())]))
    improvement = F.when(F.col("naive_mae") != 0,
                         F.lit(100.0) * (F.col("naive_mae") - F.col("mae")) / F.col("naive_mae"))
    return agg.join(spec_rows, "spec_id", "inner").select(
        "spec_id", "model_name", "window", key, "folds", "mae", "rmse", "mape",
        "naive_mae", "naive_rmse", "naive_mape", improvement.alias("improvement"))


def window_sweep(summary: DataFrame, specs: list[BacktestSpec]) -> DataFrame:
    """Summary rows of the seasonal least-squares specs at windows 12, 24 and 36."""
    ids = [s.spec_id for s in specs
           if s.model_name == "seasonal_ols" and s.min_rows == 3 and s.window in (12, 24, 36)]
    return summary.where(F.col("spec_id").isin(ids)).select(
        "spec_id", "window", KEY, "folds", "mae", "rmse", "mape", "naive_mae", "improvement")


class LeastSquares:
    """Default estimator for custom backtests: least squares with intercept (NumPy)."""

    def fit(self, X, y):
        import numpy as np
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        mx, my = X.mean(axis=0), y.mean()
        self.coef_, *_ = np.linalg.lstsq(X - mx, y - my, rcond=None)
        self.intercept_ = my - mx @ self.coef_
        return self

    def predict(self, X):
        import numpy as np
        return np.asarray(X, dtype=float) @ self.coef_ + self.intercept_


CUSTOM_SCHEMA = "game_name string, row_no int, date date, y double, pred double, naive double"


def backtest_custom_estimator(features: DataFrame, make_estimator=LeastSquares,
                              feature_cols=("lag1", "month_sin", "month_cos"), window: int = 24,
                              min_rows: int = 1, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Backtest any estimator with ``fit(X, y)`` and ``predict(X)``, one series per group.

    Spark groups the feature rows by series (a series is bounded by the number
    of months) and hands each group to pandas; the estimator is refitted on
    every fold's frame. Use it for models that moments cannot express.
    """
    cols = list(feature_cols)

    def run(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("row_no")
        X = pdf[cols].to_numpy(dtype=float)
        y = pdf[target].to_numpy(dtype=float)
        out = []
        for t in range(window, len(pdf)):
            frame = slice(t - window, t)
            Xf, yf = X[frame], y[frame]
            keep = np.isfinite(Xf).all(axis=1) & np.isfinite(yf)
            if keep.sum() < max(min_rows, 1) or not np.isfinite(X[t]).all():
                continue
            est = make_estimator().fit(Xf[keep], yf[keep])
            pred = float(np.asarray(est.predict(X[t:t + 1])).ravel()[0])
            row = pdf.iloc[t]
            out.append((row[key], int(row["row_no"]), row["date"], float(y[t]), pred, float(row["lag1"])))
        return pd.DataFrame(out, columns=["game_name", "row_no", "date", "y", "pred", "naive"])

    return (features.select(F.col(key).alias("game_name"), "row_no", "date", target, *cols)
            .groupBy("game_name").applyInPandas(run, CUSTOM_SCHEMA))


def unusual_months(folds: DataFrame, limit: float = 3.0, history: int = 12, key: str = KEY) -> DataFrame:
    """Months whose forecast error exceeds ``limit`` times the root mean square of the errors before it.

    Only rows with at least ``history`` earlier ones are judged, and never by
    later rows. Errors within a millionth of the figure count as 0. ``score``
    is the error in units of the usual one, NULL if that is 0.
    """
    error = F.col("y") - F.col("pred")
    earlier = Window.partitionBy(key).orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = folds.withColumn("error", F.when(F.abs(error) > 1e-6 * F.abs("y"), error).otherwise(0.0))
    judged = rows.select("*", F.sqrt(F.avg(F.col("error") * F.col("error")).over(earlier)).alias("spread"),
                         F.count(F.lit(1)).over(earlier).alias("before"))
    return (judged.where((F.col("before") >= history) & (F.abs("error") > limit * F.col("spread")))
            .select(key, "row_no", "date", "y", "pred", F.when(F.col("spread") != 0, F.col("error") / F.col("spread")).alias("score")))
