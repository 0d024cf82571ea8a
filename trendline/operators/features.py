"""Lag, trailing-mean and calendar features; chronological splits and folds.

All positional steps count rows, not calendar months: gaps are never filled.
Every window is partitioned by the series key, and a series is bounded by the
number of months ever listed, so each partition stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels

KEY = "game_name"
TARGET = "avg_players"
FEATURE_COLUMNS = ["game_name", "row_no", "date", "avg_players", "peak_players", "lag1", "lag2", "ma3",
                   "month_num", "month_sin", "month_cos"]
N_VAL = 6
N_TEST = 2
FOLD_WINDOWS = (12, 24, 36)


def feature_table(named: DataFrame, key: str = KEY, target: str = TARGET, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete feature rows per series, numbered 1, 2, ... in series order.

    ``keep`` names further columns to keep: ``month`` or ``appid``.
    """
    w = Window.partitionBy(key).orderBy(
        F.col("date").asc_nulls_last(), F.col("month").asc_nulls_last(),
        F.col("appid").asc_nulls_last(), F.col("avg_players").asc_nulls_last(),
        F.col("peak_players").asc_nulls_last())
    prev3 = w.rowsBetween(-3, -1)
    y = F.col(target)
    rows = named.select(
        key, "date", "avg_players", "peak_players", "month", "appid",
        F.lag(y, 1).over(w).alias("lag1"),
        F.lag(y, 2).over(w).alias("lag2"),
        F.when(F.count(y).over(prev3) == 3, F.avg(y).over(prev3)).alias("ma3"),
        F.month("date").alias("month_num"),
    )
    complete = rows.dropna(subset=[target, "lag1", "lag2", "ma3", "month_num"])
    numbered = Window.partitionBy(key).orderBy(
        F.col("date").asc_nulls_last(), F.col("month").asc_nulls_last(),
        F.col("appid").asc_nulls_last(), F.col("avg_players").asc_nulls_last(),
        F.col("peak_players").asc_nulls_last())
    return complete.select(
        key, F.row_number().over(numbered).alias("row_no"), "date", "avg_players", "peak_players",
        "lag1", "lag2", "ma3", F.col("month_num").cast("int").alias("month_num"),
        labels.month_sin("month_num").alias("month_sin"),
        labels.month_cos("month_num").alias("month_cos"), *keep)


def with_split(features: DataFrame, key: str = KEY, n_val: int = N_VAL, n_test: int = N_TEST) -> DataFrame:
    """Add ``split``: the last ``n_test`` rows are test, the ``n_val`` before are val."""
    n = F.max("row_no").over(Window.partitionBy(key))
    pos_from_end = n - F.col("row_no")
    split = (F.when(pos_from_end < n_test, F.lit("test"))
             .when(pos_from_end < n_test + n_val, F.lit("val"))
             .otherwise(F.lit("train")))
    return features.withColumn("split", split)


def chronological_split(features: DataFrame, key: str = KEY) -> DataFrame:
    return with_split(features, key).select(key, "row_no", "date", "split")


def split_summary(split_rows: DataFrame, key: str = KEY) -> DataFrame:
    return split_rows.groupBy(key, "split").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"))


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c).cast("double"))


def missing_value_audit(split_features: DataFrame, key: str = KEY) -> DataFrame:
    """Missing feature cells and targets per series and split."""
    cells = sum((F.when(_missing(c), 1).otherwise(0) for c in ["lag1", "lag2", "ma3", "month_num"]),
                F.lit(0))
    return split_features.groupBy(key, "split").agg(
        F.sum(cells).cast("bigint").alias("missing_features"),
        F.count_if(_missing(TARGET)).alias("missing_targets"))


def sliding_folds(features: DataFrame, windows=FOLD_WINDOWS, key: str = KEY) -> DataFrame:
    """One fold per row with a full window of earlier rows, for each window length."""
    w = Window.partitionBy(key).orderBy("row_no")
    start_dates = {win: F.lag("date", win).over(w) for win in windows}
    rows = features.select(key, "row_no", "date", F.lag("date", 1).over(w).alias("frame_end_date"),
                           *[d.alias(f"start_{win}") for win, d in start_dates.items()])
    folds = F.filter(F.array(*[
        F.when(F.col("row_no") > win, F.struct(F.lit(win).alias("window"),
                                               F.col(f"start_{win}").alias("frame_start_date")))
        for win in windows]), lambda s: s.isNotNull())
    return (rows.where(F.col("row_no") > min(windows))
            .select("*", F.explode(folds).alias("f"))
            .select(key, F.col("f.window").alias("window"), "row_no", "date",
                    (F.col("row_no") - F.col("f.window")).alias("frame_start"),
                    (F.col("row_no") - 1).alias("frame_end"),
                    "f.frame_start_date", "frame_end_date"))
