"""How the games of each first-year cohort keep their players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.sources.tables import cut_lineage


def ages(fact: DataFrame) -> DataFrame:
    """One row per appid and dated month: ``cohort``, ``age`` in months, ``players`` and their ``ratio`` to the start.

    Months without an average are left out, but count for the cohort, an id's
    smallest year. Of several rows for one month the largest average counts.
    The ratio is NULL where a game started with no players.
    """
    avg = F.col("avg_players")
    months = fact.groupBy("appid", "date").agg(F.min("year").alias("year"), F.max(F.when(~F.isnan(avg), avg)).alias("players"))
    by_id = Window.partitionBy("appid")
    point = F.when(F.col("date").isNotNull() & F.col("players").isNotNull(), F.struct("date", "players"))
    rows = months.select("appid", "date", "players", F.min("year").over(by_id).alias("cohort"), F.min(point).over(by_id).alias("start"))
    age = (F.year("date") - F.year("start.date")) * 12 + F.month("date") - F.month("start.date")
    return rows.where(F.col("date").isNotNull() & F.col("players").isNotNull()).select(
        "appid", "cohort", age.alias("age"), "players",
        F.when(F.col("start.players") != 0, F.col("players") / F.col("start.players")).alias("ratio"))


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, without a whole group in one task.

    Rows are sorted into ranges; each range numbers its own rows after those of
    the ranges before it, and the middle one or two rows of a group are kept.
    """
    found = rows.where(F.col(value).isNotNull()).select(*keys, value, F.xxhash64(*rows.columns).alias("_tie"))
    ranges = cut_lineage(found.repartitionByRange(*keys, value, "_tie").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    sizes = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size")).select(
        *keys, "_range", F.sum("_size").over(group).alias("_n"), (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(value))
    place = 2 * (F.col("_before") + F.col("_within"))
    return (ranges.withColumn("_within", within).join(sizes, [*keys, "_range"])
            .where((place >= F.col("_n")) & (place <= F.col("_n") + 2)).groupBy(*keys).agg(F.avg(value).alias("median")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per cohort and age: games, their players, and the median share of the players they started with."""
    rows = cut_lineage(ages(fact))
    keys = ["cohort", "age"]
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.sum("players").alias("players"))
    return totals.join(medians(rows, keys, "ratio"), keys, "left").select(
        *keys, "games", "players", F.col("median").alias("median_retention"))
