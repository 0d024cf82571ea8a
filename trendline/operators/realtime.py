"""Forecasts as they could have been made at the time.

A published month is revised by later fetches, so a fair backtest may only read
what had been fetched when the forecast was due. Every version of a month is
valid from the first day of a month after its fetch until the next version. One
pass over these versions gives the history as known on every such day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.operators import cleaning, features, loading, models
from trendline.operators.exports import current_history, newest_per_key
from trendline.sources.schemas import HISTORY_COLUMNS
from trendline.sources.tables import cut_lineage

FRAME = 24


def known_histories(exports: DataFrame) -> DataFrame:
    """The current history as known on the first day of every month (UTC), ``known_on``.

    It ends with the first such day after the last fetch; ``final`` marks that one.
    """
    versions = exports.where("month IS NOT NULL AND fetched_at IS NOT NULL").withColumn(
        "since", F.add_months(F.trunc(labels.utc_date("fetched_at"), "month"), 1))
    end = F.lit(versions.agg(F.max("since")).first()[0]).cast("date")
    newest = newest_per_key(versions, ["since", "appid", "month"], ["since", *HISTORY_COLUMNS])
    following = F.lead("since").over(Window.partitionBy("appid", "month").orderBy("since"))
    days = F.sequence("since", F.coalesce(F.add_months("until", -1), end), F.expr("INTERVAL 1 MONTH"))
    return newest.withColumn("until", following).select(F.explode(days).alias("known_on"), *HISTORY_COLUMNS).withColumn(
        "final", F.col("known_on") == end)


def real_time_forecasts(exports: DataFrame, as_of, threshold: float, k: int) -> DataFrame:
    """Seasonal forecasts of each month from the history known on its first day, with the figure published later.

    A game counts if its last feature row is of the month before and it has at
    least ``FRAME`` rows. ``y`` is the current average if it was fetched after
    the month had ended, else NULL.
    """
    day = ("known_on", "final")
    trimmed = cleaning.trim_flags(known_histories(exports), threshold, k, within=day).where("kept").select(
        *day, *cleaning.TRIMMED_COLUMNS)
    named = loading.named_history(trimmed, as_of, within=day).withColumn("series", F.struct(*day, "game_name"))
    series = Window.partitionBy("series")
    month = F.add_months(F.trunc(F.max("date").over(series), "month"), 1)
    rows = features.feature_table(named, key="series", keep=("appid",)).select(
        "*", month.alias("ahead"), F.max("row_no").over(series).alias("last"))
    # After the last fetch nothing new becomes known, so the final history also serves later months.
    due = (F.col("ahead") == F.col("series.known_on")) | (F.col("series.final") & (F.col("ahead") > F.col("series.known_on")))
    frame = cut_lineage(rows.where(due & (F.col("last") >= FRAME) & (F.col("last") - F.col("row_no") < FRAME)))
    newest = frame.where("row_no = last").select(
        "series", F.col("ahead").alias("date"), "appid", F.col("avg_players").alias("lag1"),
        labels.month_sin(F.month("ahead")).alias("month_sin"), labels.month_cos(F.month("ahead")).alias("month_cos"))
    made = models.predict(newest, models.fit(frame, models.SEASONAL_OLS, key="series"), models.SEASONAL_OLS, key="series")
    published = current_history(exports).select(
        F.col("appid").alias("_appid"), F.col("month").alias("_month"), "fetched_at", F.col("avg_players").alias("_y"))
    joined = made.join(published, (F.col("appid") == F.col("_appid")) & (labels.date_to_label("date") == F.col("_month")), "left")
    return joined.select("date", "series.game_name", "appid", F.when(
        labels.utc_date("fetched_at") >= F.add_months("date", 1), F.col("_y")).alias("y"), "pred", F.col("lag1").alias("naive"))


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """One row: how many forecasts have a published figure, and the mean absolute errors over them."""
    return forecasts.where("y IS NOT NULL").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("y") - F.col("pred"))).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"))
