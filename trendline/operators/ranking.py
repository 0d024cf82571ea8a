"""Places of all games in every calendar month.

A month holds every listed game, so it is never ranked in one task. Rows are
sorted into ranges by month and average; each range ranks its own rows and adds
the number of rows of the month in the ranges before it. Equal averages fall
into one range, so ties keep one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.sources.tables import cut_lineage


def monthly_players(history: DataFrame) -> DataFrame:
    """One row per appid and month of the current history that has an average.

    Labels that parse to the same date are one month. The row fetched last
    counts, then the larger run, the larger average and the smaller name.
    """
    avg = F.col("avg_players")
    dated = history.withColumn("date", labels.label_to_date("month")).where(
        F.col("date").isNotNull() & avg.isNotNull() & ~F.isnan(avg))
    order = F.struct(F.bitwise_not(F.unix_micros("fetched_at")), F.bitwise_not("run_id"), -avg,
                     F.col("game_name").isNull(), "game_name")
    return dated.groupBy("date", "appid").agg(F.min_by(F.struct("game_name", "avg_players"), order).alias("w")).select(
        "date", "appid", "w.*")


def monthly_ranking(players: DataFrame) -> DataFrame:
    """``place`` of every game in its month by average players, and ``prev_place`` in the month before."""
    falling = F.desc("avg_players")
    ranges = cut_lineage(players.repartitionByRange("date", falling).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("date", "range").agg(F.count(F.lit(1)).alias("n"))
    # One row per month and range.
    before = F.sum("n").over(Window.partitionBy("date").orderBy("range")) - F.col("n")
    within = F.rank().over(Window.partitionBy("date", "range").orderBy(falling))
    ranked = cut_lineage(
        ranges.withColumn("within", within).join(sizes.select("date", "range", before.alias("before")), ["date", "range"])
        .select("date", "appid", "game_name", "avg_players", (F.col("before") + F.col("within")).alias("place")))
    previous = ranked.select(F.add_months("date", 1).alias("date"), "appid", F.col("place").alias("prev_place"))
    return ranked.join(previous, ["date", "appid"], "left").select(
        "date", "appid", "game_name", "avg_players", "place", "prev_place")


def market_growth(players: DataFrame) -> DataFrame:
    """Per month, the players of the games that stayed since the month before, appeared and vanished.

    ``growth`` is the change in percent over the games that stayed; it is NULL
    if these had no players. A month without rows has no games.
    """
    none = F.lit(None).cast("double")
    sides = F.array(F.struct("date", F.col("avg_players").alias("now"), none.alias("then")),
                    F.struct(F.add_months("date", 1).alias("date"), none.alias("now"), F.col("avg_players").alias("then")))
    games = players.select("appid", F.inline(sides)).groupBy("date", "appid").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    now, then = F.col("now"), F.col("then")

    def total(value, condition):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    sums = games.groupBy("date").agg(
        F.count(now).alias("games"), total(now, now.isNotNull()).alias("players"),
        total(then, now.isNotNull()).alias("stayed_before"), total(now, then.isNotNull()).alias("stayed_now"),
        total(now, then.isNull()).alias("entered"), total(then, now.isNull()).alias("vanished"))
    before = F.col("stayed_before")
    return sums.where("games > 0").select("*", F.when(before != 0, 100 * (F.col("stayed_now") - before) / before).alias("growth"))
