"""Trimming each series' early noise, with its report and previews.

A series is keyed by ``game_name`` (two ids sharing a name form one series;
rows without a name are dropped). The current history holds one row per game
and month label, so a series is bounded by the number of months ever listed and
every window below runs over small partitions after a single shuffle by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels

KEY = "game_name"
TRIMMED_COLUMNS = ["appid", "game_name", "month", "avg_players", "peak_players", "date"]


def series_order(key: str = KEY, within: tuple[str, ...] = ()) -> Window:
    """Date order within a series, undated rows last, with full tie-breakers."""
    return Window.partitionBy(*within, key).orderBy(
        F.col("date").asc_nulls_last(), F.col("month").asc_nulls_last(),
        F.col("appid").asc_nulls_last(), F.col("avg_players").asc_nulls_last(),
        F.col("peak_players").asc_nulls_last())


def trim_flags(history: DataFrame, threshold: float = 500.0, k: int = 3, key: str = KEY,
               within: tuple[str, ...] = ()) -> DataFrame:
    """All named rows with ``date``, their position ``rn`` and a ``kept`` flag.

    Rows that differ in the columns ``within`` belong to different series.

    A row qualifies when its average is at least ``threshold`` (NULL and NaN do
    not). The first run of ``k`` consecutive qualifying rows starts the kept
    suffix; a series without such a run is kept whole.
    """
    if k < 1:
        raise ValueError("run length k must be at least 1")
    w = series_order(key, within)
    avg = F.col("avg_players")
    qualifies = avg.isNotNull() & ~F.isnan(avg) & (avg >= F.lit(float(threshold)))
    rows = (history.where(F.col(key).isNotNull())
            .withColumn("date", labels.label_to_date("month")))
    flagged = rows.select(
        "*",
        F.row_number().over(w).alias("rn"),
        F.count_if(qualifies).over(w.rowsBetween(1 - k, 0)).alias("hits"),
    )
    start = F.min(F.when(F.col("hits") == k, F.col("rn") - (k - 1))).over(Window.partitionBy(*within, key))
    return (flagged.withColumn("run_start", start)
            .withColumn("kept", F.col("rn") >= F.coalesce(F.col("run_start"), F.lit(1)))
            .drop("hits", "run_start"))


def trim_leading_noise(history: DataFrame, threshold: float = 500.0, k: int = 3, key: str = KEY) -> DataFrame:
    """Keep each series from its first qualifying run on, adding ``date``."""
    return trim_flags(history, threshold, k, key).where("kept").select(*TRIMMED_COLUMNS)


def cleaning_report(flags: DataFrame, key: str = KEY) -> DataFrame:
    """Rows before, after and removed per series, plus a total row."""
    agg = flags.rollup(key).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
        F.grouping(key).alias("g"),
    )
    return agg.select(
        key, (F.col("g") == 1).alias("is_total"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def date_coverage(trimmed: DataFrame, key: str = KEY) -> DataFrame:
    """First and last dated month of each series, as labels, and dated row count."""
    return (trimmed.groupBy(key).agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                                     F.count("date").alias("dated_rows"))
            .select(key, labels.date_to_label("lo").alias("first_month"),
                    labels.date_to_label("hi").alias("last_month"), "dated_rows"))


def series_head_tail(trimmed: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """First and last ``n`` rows of each series in date order, in one pass."""
    asc = series_order(key)
    desc = Window.partitionBy(key).orderBy(
        F.col("date").desc_nulls_first(), F.col("month").desc_nulls_first(),
        F.col("appid").desc_nulls_first(), F.col("avg_players").desc_nulls_first(),
        F.col("peak_players").desc_nulls_first())
    ranked = trimmed.select("*", F.row_number().over(asc).alias("r_head"),
                            F.row_number().over(desc).alias("r_tail"))
    sides = F.filter(F.array(
        F.when(F.col("r_head") <= n, F.struct(F.lit("head").alias("side"), F.col("r_head").alias("pos"))),
        F.when(F.col("r_tail") <= n, F.struct(F.lit("tail").alias("side"), F.col("r_tail").alias("pos"))),
    ), lambda s: s.isNotNull())
    return (ranked.where((F.col("r_head") <= n) | (F.col("r_tail") <= n))
            .select("*", F.explode(sides).alias("s"))
            .select(key, "s.side", F.col("s.pos").cast("int").alias("pos"), "appid", "month", "date",
                    "avg_players", "peak_players"))


def before_after_preview(flags: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """First ``n`` rows by month label (binary order) before and after trimming."""
    order = [F.col("month").asc_nulls_last(), F.col("appid").asc_nulls_last(),
             F.col("avg_players").asc_nulls_last(), F.col("peak_players").asc_nulls_last()]
    before = Window.partitionBy(key).orderBy(*order)
    after = Window.partitionBy(key, "kept").orderBy(*order)
    ranked = flags.select("*", F.row_number().over(before).alias("r_before"),
                          F.row_number().over(after).alias("r_after"))
    stages = F.filter(F.array(
        F.when(F.col("r_before") <= n, F.struct(F.lit("before").alias("stage"), F.col("r_before").alias("pos"))),
        F.when(F.col("kept") & (F.col("r_after") <= n),
               F.struct(F.lit("after").alias("stage"), F.col("r_after").alias("pos"))),
    ), lambda s: s.isNotNull())
    return (ranked.where((F.col("r_before") <= n) | (F.col("kept") & (F.col("r_after") <= n)))
            .select("*", F.explode(stages).alias("s"))
            .select(key, "s.stage", F.col("s.pos").cast("int").alias("pos"), "month", "avg_players",
                    "peak_players"))


def chart_game_trends(trimmed: DataFrame, key: str = KEY) -> DataFrame:
    """Dated average and peak series per game, each row with the coverage caption."""
    dated = trimmed.where(F.col("date").isNotNull())
    by_key = Window.partitionBy(key)
    with_range = dated.select("*", F.min("date").over(by_key).alias("lo"), F.max("date").over(by_key).alias("hi"))
    measures = F.array(
        F.struct(F.lit("avg_players").alias("measure"), F.col("avg_players").alias("value")),
        F.struct(F.lit("peak_players").alias("measure"), F.col("peak_players").cast("double").alias("value")),
    )
    return (with_range.select("*", F.explode(measures).alias("m"))
            .select(key, "appid", "month", "date", "m.measure", "m.value",
                    labels.date_to_label("lo").alias("first_month"),
                    labels.date_to_label("hi").alias("last_month")))


def chosen_trends(trimmed: DataFrame, chosen: DataFrame, key: str = KEY) -> DataFrame:
    """:func:`chart_game_trends` of the series named in ``chosen``; a name without data gives one row of NULLs.

    Names match exactly, and one listed several times counts once.
    """
    names = chosen.select(key).where(F.col(key).isNotNull()).distinct()
    found = chart_game_trends(trimmed.join(names, key, "left_semi"), key).withColumn("has_data", F.lit(True))
    return names.join(found, key, "left").select(
        key, F.coalesce("has_data", F.lit(False)).alias("has_data"), "appid", "month", "date", "measure", "value",
        "first_month", "last_month")


def series_gaps(trimmed: DataFrame, key: str = KEY) -> DataFrame:
    """Calendar months missing between each series' first and last dated month.

    Lags and backtest frames count rows, so a gap silently stretches them; this
    lists every missing month with the series' range. A series spans at most
    the months ever listed, so the generated month sequence stays small.
    """
    dated = trimmed.where(F.col("date").isNotNull()).select(key, "date").distinct()
    ranges = dated.groupBy(key).agg(F.min("date").alias("first_month"), F.max("date").alias("last_month"))
    months = ranges.select(key, "first_month", "last_month", F.explode(
        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    return (months.join(dated.withColumnRenamed("date", "missing_month"), [key, "missing_month"], "left_anti")
            .select(key, "missing_month", "first_month", "last_month"))
