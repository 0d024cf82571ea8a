"""Choosing a forecasting model per series, and forecasting its next month.

All models of a series are judged on the same months: only folds that every
specification predicts count. The month after a series' last row is added as a
row without a target, so its forecast is one more fold of the same backtest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.operators.backtest import KEY, TARGET, BacktestSpec

NAIVE = "naive"
#: Errors this close to the smallest, as a share of the baseline's error, tie with it.
TIE = 1e-6


def choose_model(folds: DataFrame, specs: list[BacktestSpec], key: str = KEY) -> DataFrame:
    """Per series the specification with the smallest mean absolute error, or the baseline.

    ``folds`` are those of :func:`trendline.operators.backtest.backtest_folds`.
    Ties go to the baseline, then to the smallest ``spec_id``. A series without
    a fold that all specifications predict gives no row.
    """
    ordered = sorted(specs, key=lambda s: s.spec_id)
    if not ordered:
        return folds.filter(F.lit(False)).select(
            key, F.lit(0).cast("long").alias("folds"), "spec_id", F.lit(NAIVE).alias("model_name"),
            F.col("y").alias("mae"), F.col("y").alias("naive_mae"))
    errors = [F.max(F.when(F.col("spec_id") == s.spec_id, F.abs(F.col("y") - F.col("pred")))).alias(f"e{k}")
              for k, s in enumerate(ordered)]
    common = folds.groupBy(key, "row_no").agg(F.max(F.abs(F.col("y") - F.col("naive"))).alias("naive"), *errors).dropna()
    means = common.groupBy(key).agg(F.count(F.lit(1)).alias("folds"), F.avg("naive").alias("naive_mae"),
                                    *(F.avg(f"e{k}").alias(f"e{k}") for k in range(len(ordered))))

    def candidate(spec_id, name: str, mae: str):
        return F.struct(F.lit(spec_id).cast("int").alias("spec_id"), F.lit(name).alias("model_name"), F.col(mae).alias("mae"))

    # In order of preference, so the first one close enough to the smallest error is the pick.
    candidates = F.array(candidate(None, NAIVE, "naive_mae"),
                         *(candidate(s.spec_id, s.model_name, f"e{k}") for k, s in enumerate(ordered)))
    return (means.withColumn("least", F.least("naive_mae", *(f"e{k}" for k in range(len(ordered)))))
            .withColumn("pick", F.filter(candidates, lambda c: c["mae"] - F.col("least") <= TIE * F.col("naive_mae"))[0])
            .select(key, "folds", "pick.spec_id", "pick.model_name", "pick.mae", "naive_mae"))


def with_next_month(features: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """``features`` plus one row per series for the month after its last row, with a NULL target."""
    last = F.max("row_no").over(Window.partitionBy(key))
    date = F.add_months(F.trunc("date", "month"), 1)
    month_num = F.month(date).cast("int")
    following = {
        "row_no": F.col("row_no") + 1, "date": date, target: F.lit(None).cast("double"),
        "lag1": F.col(target), "lag2": F.col("lag1"), "ma3": (F.col(target) + F.col("lag1") + F.col("lag2")) / 3,
        "month_num": month_num, "month_sin": labels.month_sin(month_num), "month_cos": labels.month_cos(month_num)}
    row = F.struct(*(F.col(c) for c in following))
    next_row = F.struct(*(value.cast(features.schema[c].dataType).alias(c) for c, value in following.items()))
    rows = F.when(F.col("row_no") == F.col("last"), F.array(row, next_row)).otherwise(F.array(row))
    return features.withColumn("last", last).select(key, F.explode(rows).alias("r")).select(key, "r.*")


def next_month_forecasts(months: DataFrame, folds: DataFrame, picks: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """One forecast per series for its row without a target, by the picked model or the baseline."""
    ahead = months.filter(F.col(target).isNull()).select(key, "date", F.col("lag1").alias("naive"))
    predicted = folds.filter(F.col("y").isNull()).select(key, "spec_id", "pred")
    chosen = picks.select(key, "spec_id", "model_name").join(predicted, [key, "spec_id"], "left")
    return ahead.join(chosen, key, "left").select(
        key, "date", "spec_id", F.coalesce("model_name", F.lit(NAIVE)).alias("model_name"),
        F.when(F.col("spec_id").isNull(), F.col("naive")).otherwise(F.col("pred")).alias("pred"), "naive")
