"""Dimension and fact tables of the trimmed history, their views and reports.

``games`` holds distinct (appid, game_name) pairs and ``player_history`` the
monthly facts with parsed year and month. The views are DataFrame functions
over the inner join of the two; they are also published as temporary views so
that SQL can query them. Where several histories share the tables, the columns
``within`` tell them apart and come first in every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions import labels

FACT_COLUMNS = ["appid", "month", "avg_players", "peak_players", "year", "month_num", "date"]
NAMED_COLUMNS = ["game_name", "appid", "month", "avg_players", "peak_players", "year"]


def games_dimension(trimmed: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (appid, game_name) pairs, taken before invalid labels are dropped."""
    return trimmed.select(*within, "appid", "game_name").distinct()


def _with_parts(rows: DataFrame, as_of) -> DataFrame:
    """``rows`` with ``year`` and ``month_num``, without those that lack them.

    Expanded from an array, the parts are computed once for each row and not
    again for the filter.
    """
    year, month_num = labels.label_to_parts("month", as_of)
    return (rows.select("*", F.inline(F.array(F.struct(year.alias("year"), month_num.alias("month_num")))))
            .dropna(subset=["year", "month_num"]))


def player_history(trimmed: DataFrame, as_of, within: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with lenient (year, month_num); rows without both are dropped."""
    return _with_parts(trimmed, as_of).select(*within, *FACT_COLUMNS)


def history_with_names(fact: DataFrame, games: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of fact and dimension on appid; an id with two names doubles."""
    return games.join(fact, [*within, "appid"], "inner").select(*within, "game_name", *FACT_COLUMNS)


def named_history(trimmed: DataFrame, as_of, within: tuple[str, ...] = ()) -> DataFrame:
    """:func:`history_with_names` of the dimension and fact of ``trimmed``, in one pass.

    The names of each id are gathered over a window partitioned by appid
    (before invalid labels are dropped, as the dimension is) and every fact row
    is repeated once per name. An id has few names and at most one row per
    month label, so the window stays small, and no join or second read of
    ``trimmed`` is needed.
    """
    names = F.array_sort(F.collect_set("game_name").over(Window.partitionBy(*within, "appid")))
    rows = trimmed.select(*within, "appid", "month", "avg_players", "peak_players", "date", names.alias("names"))
    return _with_parts(rows, as_of).select(*within, F.explode("names").alias("game_name"), *FACT_COLUMNS)


def latest_player_data(named: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows at each id's greatest (year, month_num), compared as a pair; ties all kept."""
    newest = F.max(F.struct("year", "month_num")).over(Window.partitionBy(*within, "appid"))
    return (named.withColumn("newest", newest)
            .where(F.struct("year", "month_num") == F.col("newest"))
            .select(*within, *NAMED_COLUMNS))


def latest_player_data_literal(named: DataFrame) -> DataFrame:
    """Rows matching the separate maxima of year and month number per id."""
    by_id = Window.partitionBy("appid")
    return (named.select("*", F.max("year").over(by_id).alias("max_year"),
                         F.max("month_num").over(by_id).alias("max_month"))
            .where((F.col("year") == F.col("max_year")) & (F.col("month_num") == F.col("max_month")))
            .select(*NAMED_COLUMNS))


def top_games_avg(named: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per (appid, name): mean of monthly averages, highest peak, months tracked."""
    return named.groupBy(*within, "appid", "game_name").agg(
        F.avg("avg_players").alias("avg_avg_players"),
        F.max("peak_players").alias("max_peak_players"),
        F.count(F.lit(1)).alias("months_tracked"),
    ).select(*within, "game_name", "appid", "avg_avg_players", "max_peak_players", "months_tracked")


def yearly_trends(named: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per (appid, name, year): mean monthly average and highest peak; appid not output."""
    return (named.where(F.col("year").isNotNull())
            .groupBy(*within, "appid", "game_name", "year")
            .agg(F.avg("avg_players").alias("avg_players_year"),
                 F.max("peak_players").alias("peak_players_year"))
            .select(*within, "game_name", "year", "avg_players_year", "peak_players_year"))


def database_summary(games: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: games, records and the year range of the loaded tables."""
    g = games.agg(F.count(F.lit(1)).alias("games"))
    f = fact.agg(F.count(F.lit(1)).alias("records"), F.min("year").alias("min_year"),
                 F.max("year").alias("max_year"))
    return g.crossJoin(f)


def top_latest_games(latest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest rows with the highest average, with their place."""
    order = [F.col("avg_players").desc_nulls_last(), F.col("appid").asc_nulls_last(),
             F.col("game_name").asc_nulls_last(), F.col("month").asc_nulls_last()]
    top = latest.orderBy(*order).limit(n)
    # The numbering window sees at most n rows left by the top-k sort.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"),
                      "game_name", "avg_players")


def first_year_cohort(fact: DataFrame, year: int = 2012) -> DataFrame:
    """Ids whose smallest observed year equals ``year``."""
    return (fact.where(F.col("year").isNotNull()).groupBy("appid")
            .agg(F.min("year").alias("first_year"))
            .where(F.col("first_year") == F.lit(year)))


def cohort_rows(named: DataFrame, year: int = 2012) -> DataFrame:
    """Whole named history, all columns, of the ids first observed in ``year``.

    Every fact row of an id appears in the named history under each of its
    names, so the smallest year over the id's named rows is its first observed
    year; a window by appid finds it without a join.
    """
    first = F.min("year").over(Window.partitionBy("appid"))
    return named.withColumn("first_year", first).where(F.col("first_year") == F.lit(year)).drop("first_year")


def cohort_history(named: DataFrame, year: int = 2012) -> DataFrame:
    """Whole named history of the ids first observed in ``year``, every year included."""
    return cohort_rows(named, year).select(*NAMED_COLUMNS)


def tracked_history(named: DataFrame) -> DataFrame:
    """Named history of every id with any fact row.

    The named history is an inner join of fact and dimension, so every one of
    its ids has fact rows and all rows are kept.
    """
    return named.select(*NAMED_COLUMNS)


def ordered_history(named: DataFrame) -> DataFrame:
    """Every named row with its chronological position within its name."""
    w = Window.partitionBy("game_name").orderBy(
        F.col("year").asc_nulls_last(), F.col("month_num").asc_nulls_last(),
        F.col("month").asc_nulls_last(), F.col("appid").asc_nulls_last(),
        F.col("avg_players").asc_nulls_last(), F.col("peak_players").asc_nulls_last())
    return named.select("game_name", F.row_number().over(w).alias("pos"), "appid", "month",
                        "avg_players", "peak_players", "year", "month_num")


def chart_year_scatter(named: DataFrame, n: int = 5) -> DataFrame:
    """Every monthly (name, year, average) of the ``n`` smallest names."""
    first = named.select("game_name").distinct().orderBy("game_name").limit(n)
    # At most n names: a proven bound, so the semi-join broadcasts them.
    return named.join(F.broadcast(first), "game_name", "left_semi").select(
        "game_name", "year", "avg_players")


def chart_cohort_lines(cohort: DataFrame) -> DataFrame:
    """One numbered series of monthly averages per name of a cohort (from :func:`cohort_rows`)."""
    w = Window.partitionBy("game_name").orderBy(
        F.col("year").asc_nulls_last(), F.col("month_num").asc_nulls_last(),
        F.col("month").asc_nulls_last(), F.col("appid").asc_nulls_last(),
        F.col("avg_players").asc_nulls_last(), F.col("peak_players").asc_nulls_last())
    return cohort.select("game_name", F.row_number().over(w).alias("point"), "year", "month_num",
                         "avg_players")


def publish_views(spark: SparkSession, games: DataFrame, fact: DataFrame,
                  within: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Register the tables and the three summary views as temporary views."""
    named = history_with_names(fact, games, within)
    views = {
        "games": games,
        "player_history": fact,
        "latest_player_data": latest_player_data(named, within),
        "top_games_avg": top_games_avg(named, within).orderBy(*within, F.col("avg_avg_players").desc_nulls_last()),
        "yearly_trends": yearly_trends(named, within).orderBy(*within, "game_name", "year"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
