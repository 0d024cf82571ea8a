"""Forecasting jobs: features, splits, diagnostics, fits, scores and backtests.

Input is the named history of :mod:`trendline.plans.history`; the series key
is ``game_name``. Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import backtest as bt
from trendline.operators import choice
from trendline.operators import diagnostics as diag
from trendline.operators import features as feat
from trendline.operators import models, pooled, realtime
from trendline.plans.history import CHAIN_SQL, Panel
from trendline.sources import tables
from trendline.sources.tables import read_table

KEY = "game_name"
VAL_MODELS = [models.FULL_OLS, models.LAG1_OLS, models.SEASONAL_OLS]


def features_of(panel: Panel) -> DataFrame:
    return feat.feature_table(panel.named)


def split_features(panel: Panel) -> DataFrame:
    return feat.with_split(features_of(panel))


def shared_split_features(panel: Panel) -> DataFrame:
    """Split feature rows materialised once, for jobs that fit and then score."""
    return tables.cut_lineage(split_features(panel))


def train_rows(panel: Panel) -> DataFrame:
    return split_features(panel).where(F.col("split") == "train")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lag, trailing-mean and calendar feature rows per series."""
    return features_of(Panel(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test label per feature row."""
    return feat.chronological_split(features_of(Panel(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range and size of each split of each series."""
    return feat.split_summary(feat.chronological_split(features_of(Panel(spark, data_dir))))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing feature cells and targets per split."""
    return feat.missing_value_audit(split_features(Panel(spark, data_dir)))


def sliding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest folds for windows 12, 24 and 36."""
    return feat.sliding_folds(features_of(Panel(spark, data_dir)))


def _arrays(spark, data_dir):
    return diag.correlogram_arrays(train_rows(Panel(spark, data_dir)))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of each series' training target at lags 0..24."""
    return diag.autocorrelation(diag.acf_arrays(train_rows(Panel(spark, data_dir))))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yule-Walker PACF of each series' training target."""
    return diag.partial_autocorrelation(_arrays(spark, data_dir))


def chart_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF by lag with 95% bands."""
    return diag.chart_correlogram(_arrays(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of target and features on training rows."""
    return diag.feature_correlation(train_rows(Panel(spark, data_dir)))


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition number of the raw training features."""
    return diag.condition_number(train_rows(Panel(spark, data_dir)))


def ols_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on lag1, lag2, ma3 and month number, per series."""
    return models.fit(train_rows(Panel(spark, data_dir)), models.FULL_OLS)


def ols_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on lag1 alone, per series."""
    return models.fit(train_rows(Panel(spark, data_dir)), models.LAG1_OLS)


def ols_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on lag1 and the cyclical month, per series."""
    return models.fit(train_rows(Panel(spark, data_dir)), models.SEASONAL_OLS)


def ridge_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised ridge (alpha 10) on the seasonal features, raw-scale weights."""
    return models.fit(train_rows(Panel(spark, data_dir)), models.SEASONAL_RIDGE)


def _naive(rows: DataFrame) -> DataFrame:
    return rows.withColumn("model_name", F.lit("naive")).withColumn("pred", F.col("lag1"))


def naive_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast errors on validation and test rows."""
    rows = split_features(Panel(spark, data_dir)).where(F.col("split").isin("val", "test"))
    return models.scores(_naive(rows), [KEY, "split"])


def _predictions(rows: DataFrame, fits: DataFrame, specs) -> DataFrame:
    """Predictions of every fitted model in ``fits`` on ``rows``, plus the baseline."""
    x = F.lit(None).cast("array<double>")
    for s in specs:
        x = F.when(F.col("model_name") == s.model_name,
                   F.array(*[F.col(f).cast("double") for f in s.features])).otherwise(x)
    joined = rows.join(fits.select(KEY, "model_name", "intercept", "coef"), KEY, "inner")
    dot = F.aggregate(F.zip_with("coef", x, lambda c, v: c * v), F.lit(0.0), lambda a, b: a + b)
    fitted = joined.withColumn("pred", F.col("intercept") + dot)
    cols = [KEY, "split", "model_name", "avg_players", "pred"]
    return fitted.select(*cols).unionByName(_naive(rows).select(*cols))


def _fits(rows: DataFrame, specs) -> DataFrame:
    out = None
    for s in specs:
        f = models.fit(rows, s)
        out = f if out is None else out.unionByName(f)
    return out


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of the three fitted models and the baseline."""
    rows = shared_split_features(Panel(spark, data_dir))
    fits = _fits(rows.where(F.col("split") == "train"), VAL_MODELS)
    preds = _predictions(rows.where(F.col("split") == "val"), fits, VAL_MODELS)
    return models.scores(preds, [KEY, "model_name"])


def final_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal refit on train plus validation, scored with the baseline on test."""
    rows = shared_split_features(Panel(spark, data_dir))
    fits = models.fit(rows.where(F.col("split").isin("train", "val")), models.SEASONAL_OLS)
    preds = _predictions(rows.where(F.col("split") == "test"), fits, [models.SEASONAL_OLS])
    scored = models.scores(preds, [KEY, "model_name"])
    return scored.join(fits.select(KEY, "model_name", "intercept", "coef"), [KEY, "model_name"], "left") \
        .select(KEY, "model_name", "n_rows", "mae", "rmse", "mape", "intercept", "coef")


def evaluate_forecasts(panel: Panel, out_dir: str) -> DataFrame:
    """Whole forecasting job: write features, coefficients and scores; return scores.

    The feature table is written first and read back, which cuts the lineage
    of the history chain for every later stage.
    """
    spark = panel.spark
    tables.overwrite_parquet(split_features(panel), f"{out_dir}/features")
    rows = spark.read.parquet(f"{out_dir}/features")
    val_fits = _fits(rows.where(F.col("split") == "train"), VAL_MODELS) \
        .withColumn("fitted_on", F.lit("train"))
    test_fit = models.fit(rows.where(F.col("split").isin("train", "val")), models.SEASONAL_OLS) \
        .withColumn("fitted_on", F.lit("train_val"))
    tables.overwrite_parquet(val_fits.unionByName(test_fit), f"{out_dir}/coefficients")
    fits = spark.read.parquet(f"{out_dir}/coefficients")
    val = models.scores(_predictions(rows.where(F.col("split") == "val"),
                                     fits.where(F.col("fitted_on") == "train"), VAL_MODELS),
                        [KEY, "split", "model_name"])
    test = models.scores(_predictions(rows.where(F.col("split") == "test"),
                                      fits.where(F.col("fitted_on") == "train_val"), [models.SEASONAL_OLS]),
                         [KEY, "split", "model_name"])
    tables.overwrite_parquet(val.unionByName(test), f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores").select(
        KEY, "split", "model_name", "n_rows", "mae", "rmse", "mape")


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test scores of all models for every series."""
    return evaluate_forecasts(Panel(spark, data_dir), tables.new_work_dir(spark, "forecast_evaluation"))


def backtest_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal least squares refitted on the previous 24 rows for every fold."""
    folds = bt.backtest_folds(features_of(Panel(spark, data_dir)), [bt.SEASONAL_24])
    return folds.drop("spec_id")


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a game gained or lost far more players than its usual forecast errors explain."""
    return bt.unusual_months(backtest_seasonal(spark, data_dir))


def _specs(spark, data_dir):
    return bt.specs_from_table(read_table(spark, data_dir, "model_specs"))


def backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtests of every model specification for every series."""
    return bt.backtest_folds(features_of(Panel(spark, data_dir)), _specs(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold count, errors and MAE improvement per specification and series."""
    specs = _specs(spark, data_dir)
    return bt.backtest_summary(bt.backtest_folds(features_of(Panel(spark, data_dir)), specs), specs)


def backtest_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal least squares backtests at windows 12, 24 and 36."""
    specs = _specs(spark, data_dir)
    sweep = [s for s in specs if s.model_name == "seasonal_ols" and s.min_rows == 3
             and s.window in (12, 24, 36)]
    summary = bt.backtest_summary(bt.backtest_folds(features_of(Panel(spark, data_dir)), sweep), sweep)
    return bt.window_sweep(summary, sweep)


def backtest_custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of a caller-supplied estimator (default: NumPy least squares)."""
    return bt.backtest_custom_estimator(features_of(Panel(spark, data_dir)))


def choose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series the specification, or persistence, with the smallest error over the same months."""
    specs = _specs(spark, data_dir)
    return choice.choose_model(bt.backtest_folds(features_of(Panel(spark, data_dir)), specs), specs)


def write_forecasts(panel: Panel, specs: list[bt.BacktestSpec], out_dir: str) -> DataFrame:
    """Forecast every series' next month and replace the table ``next_month`` under ``out_dir``.

    One backtest gives both the errors that choose a model and its forecast.
    """
    months = tables.cut_lineage(choice.with_next_month(features_of(panel)))
    folds = tables.cut_lineage(bt.backtest_folds(months, specs))
    picks = choice.choose_model(folds.where(F.col("y").isNotNull()), specs)
    tables.overwrite_parquet(choice.next_month_forecasts(months, folds, picks), f"{out_dir}/next_month")
    return panel.spark.read.parquet(f"{out_dir}/next_month")


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every game's next, not yet observed month, by the model that suits it."""
    return write_forecasts(Panel(spark, data_dir), _specs(spark, data_dir), tables.new_work_dir(spark, "forecast_next_month"))


def write_pooled_forecasts(panel: Panel, out_dir: str) -> DataFrame:
    """Train one model on all games, store it and forecast with the stored model; return its test forecasts.

    Under ``out_dir`` the model is in ``pooled_model``, every game's next month
    in ``pooled_next_month`` and the forecasts of the test months in ``pooled_test``.
    """
    rows = shared_split_features(panel)
    pooled.fit(rows.where("split <> 'test'")).write().overwrite().save(f"{out_dir}/pooled_model")
    model = PipelineModel.load(f"{out_dir}/pooled_model")
    ahead = choice.with_next_month(rows.drop("split")).where(F.col("avg_players").isNull())
    tables.overwrite_parquet(model.transform(ahead).select(KEY, "date", "pred", F.col("lag1").alias("naive")), f"{out_dir}/pooled_next_month")
    tested = model.transform(rows.where("split = 'test'")).select(
        KEY, "row_no", "date", F.col("avg_players").alias("y"), "pred", F.col("lag1").alias("naive"))
    tables.overwrite_parquet(tested, f"{out_dir}/pooled_test")
    return panel.spark.read.schema(tested.schema).parquet(f"{out_dir}/pooled_test")


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test forecasts of one model trained on all games, which also serves games too short for their own."""
    return write_pooled_forecasts(Panel(spark, data_dir), tables.new_work_dir(spark, "pooled_forecast"))


def write_real_time_backtest(panel: Panel, out_dir: str) -> DataFrame:
    """Write the table ``real_time_forecasts`` and its mean errors, ``real_time_errors``; return the former."""
    made = realtime.real_time_forecasts(panel.exports, panel.as_of, panel.threshold, panel.k)
    tables.overwrite_parquet(made, f"{out_dir}/real_time_forecasts")
    stored = panel.spark.read.schema(made.schema).parquet(f"{out_dir}/real_time_forecasts")
    tables.overwrite_parquet(realtime.mean_errors(stored), f"{out_dir}/real_time_errors")
    return stored


def real_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecasts from the figures fetched by then, against those published after the month."""
    return write_real_time_backtest(Panel(spark, data_dir), tables.new_work_dir(spark, "real_time_backtest"))


# Expected-result SQL (DuckDB dialect) for the jobs that SQL states directly; the
# multi-feature fits and the condition number are checked against NumPy.


FEATURES_CTE = """
feat0 AS (
  SELECT game_name, date, avg_players, peak_players,
         lag(avg_players, 1) OVER w AS lag1, lag(avg_players, 2) OVER w AS lag2,
         CASE WHEN count(avg_players) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
              THEN avg(avg_players) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS ma3,
         month, appid
  FROM named
  WINDOW w AS (PARTITION BY game_name ORDER BY date NULLS LAST, month NULLS LAST, appid NULLS LAST,
               avg_players NULLS LAST, peak_players NULLS LAST)),
feat AS (
  SELECT game_name, CAST(row_number() OVER (PARTITION BY game_name ORDER BY date NULLS LAST, month NULLS LAST,
           appid NULLS LAST, avg_players NULLS LAST, peak_players NULLS LAST) AS INTEGER) AS row_no,
         date, avg_players, peak_players, lag1, lag2, ma3, CAST(month(date) AS INTEGER) AS month_num,
         sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
  FROM feat0
  WHERE avg_players IS NOT NULL AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND ma3 IS NOT NULL
    AND date IS NOT NULL),
split AS (
  SELECT *, CASE WHEN row_no > max(row_no) OVER (PARTITION BY game_name) - 2 THEN 'test'
                 WHEN row_no > max(row_no) OVER (PARTITION BY game_name) - 8 THEN 'val'
                 ELSE 'train' END AS split
  FROM feat)
"""


def _with(select: str) -> str:
    return f"WITH {CHAIN_SQL}, {FEATURES_CTE} {select}"


FEATURE_TABLE_SQL = _with("SELECT * FROM feat")
CHRONOLOGICAL_SPLIT_SQL = _with("SELECT game_name, row_no, date, split FROM split")
SPLIT_SUMMARY_SQL = _with("""
SELECT game_name, split, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count
FROM split GROUP BY ALL
""")
MISSING_VALUE_AUDIT_SQL = _with("""
SELECT game_name, split,
       CAST(sum((lag1 IS NULL OR isnan(lag1))::INT + (lag2 IS NULL OR isnan(lag2))::INT
                + (ma3 IS NULL OR isnan(ma3))::INT + (month_num IS NULL)::INT) AS BIGINT) AS missing_features,
       count(*) FILTER (WHERE avg_players IS NULL OR isnan(avg_players)) AS missing_targets
FROM split GROUP BY ALL
""")
SLIDING_FOLDS_SQL = _with("""
SELECT f.game_name, w.win AS "window", f.row_no, f.date, f.row_no - w.win AS frame_start, f.row_no - 1 AS frame_end,
       s.date AS frame_start_date, e.date AS frame_end_date
FROM feat f CROSS JOIN (VALUES (12), (24), (36)) w(win)
JOIN feat s ON s.game_name = f.game_name AND s.row_no = f.row_no - w.win
JOIN feat e ON e.game_name = f.game_name AND e.row_no = f.row_no - 1
""")
AUTOCORRELATION_SQL = f"""
WITH {CHAIN_SQL}, {FEATURES_CTE},
dev AS (SELECT game_name, row_no, avg_players, avg_players - avg(avg_players) OVER (PARTITION BY game_name) AS d
        FROM split WHERE split = 'train')
SELECT t.game_name, CAST(r.k AS INTEGER) AS lag,
       CASE WHEN t.varies THEN coalesce(p.sk, 0) / t.s0 END AS acf, t.n
FROM (SELECT game_name, count(*) AS n, sum(d * d) AS s0, min(avg_players) < max(avg_players) AS varies
      FROM dev GROUP BY game_name) t
CROSS JOIN range(0, 25) r(k)
LEFT JOIN (SELECT a.game_name, b.row_no - a.row_no AS k, sum(a.d * b.d) AS sk
           FROM dev a JOIN dev b ON a.game_name = b.game_name AND b.row_no >= a.row_no
           GROUP BY ALL) p ON p.game_name = t.game_name AND p.k = r.k
WHERE r.k < t.n
"""
NAIVE_FORECAST_SCORES_SQL = _with("""
SELECT game_name, split, count(*) AS n_rows, avg(abs(avg_players - lag1)) AS mae,
       sqrt(avg((avg_players - lag1) ^ 2)) AS rmse,
       100 * avg(CASE WHEN avg_players <> 0 THEN abs(avg_players - lag1) / abs(avg_players) ELSE 0 END) AS mape
FROM split WHERE split IN ('val', 'test') GROUP BY ALL
""")
OLS_LAG1_SQL = _with("""
SELECT game_name, 'lag1_ols' AS model_name, count(*) AS n_rows,
       avg(avg_players) - coalesce(covar_pop(avg_players, lag1) / nullif(var_pop(lag1), 0), 0) * avg(lag1) AS intercept,
       [coalesce(covar_pop(avg_players, lag1) / nullif(var_pop(lag1), 0), 0)] AS coef
FROM split WHERE split = 'train' GROUP BY game_name
""")
