"""Reports for people: lines of text and the state of followed games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.sources.tables import cut_lineage

MISSING = "None"


def plain(number: Column) -> Column:
    """The number as it is, or ``None`` for NULL."""
    return F.coalesce(number.cast("string"), F.lit(MISSING))


def grouped(number: Column, digits: int = 0) -> Column:
    """The number with a comma before every three digits; halves round to the even neighbour."""
    return F.coalesce(F.format_number(F.bround(number, digits), digits), F.lit(MISSING))


def database_report(summary: DataFrame, top: DataFrame) -> DataFrame:
    """Numbered lines from :func:`~trendline.operators.loading.database_summary` and ``top_latest_games``."""
    totals = [F.concat(F.lit("Total games: "), plain(F.col("games"))),
              F.concat(F.lit("Total player records: "), plain(F.col("records"))),
              F.concat(F.lit("Date range: "), plain(F.col("min_year")), F.lit(" - "), plain(F.col("max_year")))]
    lines = summary.select(F.posexplode(F.array(*totals)).alias("pos", "text")).select(
        (F.col("pos") + 1).alias("line_no"), "text")
    places = top.select((F.col("place") + len(totals)).alias("line_no"), F.concat(
        F.col("place").cast("string"), F.lit(". "), F.coalesce("game_name", F.lit(MISSING)), F.lit(": "),
        grouped(F.col("avg_players")), F.lit(" avg players")).alias("text"))
    return lines.union(places)


def plain_name(name: str) -> Column:
    """The name in lower case, without outer white space and with single spaces inside; NULL if blank."""
    return F.nullif(F.lower(F.btrim(F.regexp_replace(name, r"[ \t\r\n]+", " "))), F.lit(""))


def watchlist_report(watchlist: DataFrame, exports: DataFrame, ranked: DataFrame) -> DataFrame:
    """The latest month of every game on the watchlist, with the month and the year before.

    An entry stands for every appid that ever had its name in ``exports``, up
    to case and white space. ``ranked`` has the places of each month. Entries
    that match nothing stay, with NULLs. Repeated entries count once.
    """
    entries = watchlist.select("entry_id", "game_name", "owner").distinct().withColumn("name", plain_name("game_name"))
    names = exports.where("appid IS NOT NULL").select("appid", "game_name").distinct().select(
        "appid", plain_name("game_name").alias("name")).distinct()
    matched = cut_lineage(entries.join(names, "name", "left").drop("name"))
    newest = F.max(F.struct("date", F.col("game_name").alias("current_name"), "avg_players", "place"))
    # One entry per month that the game was ever listed.
    months = F.map_from_entries(F.collect_list(F.struct("date", "avg_players")))
    latest = ranked.join(matched.select("appid"), "appid", "left_semi").groupBy("appid").agg(newest.alias("last"), months.alias("months"))

    def earlier(count: int, name: str) -> Column:
        return F.try_element_at("months", F.add_months("last.date", -count)).alias(name)

    return matched.join(latest, "appid", "left").select(
        "entry_id", "game_name", "owner", "appid", "last.current_name", "last.date", "last.avg_players", "last.place",
        earlier(1, "prev_avg_players"), earlier(12, "year_ago_avg_players"))
