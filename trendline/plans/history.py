"""Jobs from the current history through trimming, loading and the views.

The chain is: history exports -> current history (newest version per id and
label) -> trimmed history (threshold 500, run length 2) -> ``games`` dimension
and ``player_history`` fact (``as_of`` 2027-01-01) -> named history and views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import cleaning, cohorts, loading, ranking, reports
from trendline.operators import exports as export_ops
from trendline.sources import tables
from trendline.sources.schemas import HISTORY_COLUMNS
from trendline.sources.tables import read_table

AS_OF = dt.date(2027, 1, 1)
THRESHOLD = 500.0
RUN_LENGTH = 2
COHORT_YEAR = 2012


class Panel:
    """The stages of the history chain over one data folder.

    Single-consumer jobs stay one lazy plan. Jobs that read the trimmed
    history in more than one branch (dimension and fact, for instance) use
    :attr:`shared_trimmed`, which is materialised once in the checkpoint
    folder, so the export merge runs once per job.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF,
                 threshold: float = THRESHOLD, k: int = RUN_LENGTH, exports: DataFrame | None = None):
        self.spark = spark
        self.exports = exports if exports is not None else read_table(spark, data_dir, "history_exports")
        self.as_of, self.threshold, self.k = as_of, threshold, k
        self._shared: DataFrame | None = None

    @property
    def current(self) -> DataFrame:
        return export_ops.current_history(self.exports)

    @property
    def flags(self) -> DataFrame:
        return cleaning.trim_flags(self.current, self.threshold, self.k)

    @property
    def trimmed(self) -> DataFrame:
        return self.flags.where("kept").select(*cleaning.TRIMMED_COLUMNS)

    @property
    def shared_trimmed(self) -> DataFrame:
        if self._shared is None:
            self._shared = tables.cut_lineage(self.trimmed)
        return self._shared

    @property
    def games(self) -> DataFrame:
        return loading.games_dimension(self.shared_trimmed)

    @property
    def fact(self) -> DataFrame:
        return loading.player_history(self.shared_trimmed, self.as_of)

    @property
    def named(self) -> DataFrame:
        return loading.named_history(self.trimmed, self.as_of)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed history: each series from its first run of qualifying months on."""
    return Panel(spark, data_dir).trimmed


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, after and removed by trimming, per game and in total."""
    return cleaning.cleaning_report(Panel(spark, data_dir).flags)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated month of each trimmed series."""
    return cleaning.date_coverage(Panel(spark, data_dir).trimmed)


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five rows of each trimmed series."""
    return cleaning.series_head_tail(Panel(spark, data_dir).trimmed)


def before_after_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows by label before and after trimming."""
    return cleaning.before_after_preview(Panel(spark, data_dir).flags)


def chart_game_trends(spark: SparkSession, data_dir: str, games: list[str] | None = None) -> DataFrame:
    """Dated average and peak series per game with coverage captions; of all games, or of those named."""
    trimmed = Panel(spark, data_dir).trimmed
    return cleaning.chart_game_trends(trimmed if games is None else trimmed.where(F.col("game_name").isin(games)))


def chart_chosen_games(spark: SparkSession, data_dir: str, games: list[str] | None = None) -> DataFrame:
    """Trend chart data of the ``games`` named, by default those of the watchlist, and which have none."""
    if games is None:
        chosen = read_table(spark, data_dir, "watchlist").select("game_name")
    else:
        chosen = spark.createDataFrame([(g,) for g in games], "game_name string")
    return cleaning.chosen_trends(Panel(spark, data_dir).trimmed, chosen)


def monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every game by average players in every month and in the month before."""
    return ranking.monthly_ranking(ranking.monthly_players(Panel(spark, data_dir).current))


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change in players over all games, split into games that stayed, appeared and vanished."""
    return ranking.market_growth(ranking.monthly_players(Panel(spark, data_dir).current))


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every game on the watchlist is doing, found despite sloppy spelling and later renaming."""
    return reports.watchlist_report(read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "history_exports"),
                                    monthly_ranking(spark, data_dir))


def games_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games dimension of the trimmed history."""
    return loading.games_dimension(Panel(spark, data_dir).trimmed)


def load_tables(panel: Panel, out_dir: str) -> dict[str, DataFrame]:
    """Write ``games`` and ``player_history`` (by year), publish the views.

    Both tables are replaced in full, so reloading adds no duplicates. The
    returned DataFrames read the written tables back.
    """
    spark = panel.spark
    games, fact = panel.games, panel.fact
    tables.overwrite_parquet(games, f"{out_dir}/games")
    tables.overwrite_parquet(fact.hint("rebalance", "year"), f"{out_dir}/player_history", partition_by=["year"])
    # With the schemas given, tables without any row can be read back too.
    games = spark.read.schema(games.schema).parquet(f"{out_dir}/games")
    fact = spark.read.schema(fact.schema).parquet(f"{out_dir}/player_history").select(*loading.FACT_COLUMNS)
    loading.publish_views(spark, games, fact)
    return {"games": games, "player_history": fact}


def load_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load job; returns the written fact table."""
    out = tables.new_work_dir(spark, "load_history_tables")
    return load_tables(Panel(spark, data_dir), out)["player_history"]


def load_csv(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, DataFrame]:
    """The load job over history CSV files, raw or already trimmed.

    Of several rows for one game and month, the one in the newest file wins.
    Trimming leaves a trimmed series as it is, so both kinds give the same tables.
    """
    rows = tables.read_csv(spark, csv_path).select(
        "*", F.lit(0).cast("long").alias("run_id"), F.col("_metadata.file_modification_time").alias("fetched_at"))
    return load_tables(Panel(spark, "", exports=rows.select(*HISTORY_COLUMNS)), out_dir)


def history_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact joined to the dimension by appid."""
    return Panel(spark, data_dir).named


def latest_player_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest (year, month) rows per game."""
    return loading.latest_player_data(Panel(spark, data_dir).named)


def latest_player_data_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at the separate maxima of year and month number per game."""
    return loading.latest_player_data_literal(Panel(spark, data_dir).named)


def top_games_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: mean monthly average, highest peak, months tracked."""
    return loading.top_games_avg(Panel(spark, data_dir).named)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and year: mean monthly average and highest peak."""
    return loading.yearly_trends(Panel(spark, data_dir).named)


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and year range of the loaded tables."""
    p = Panel(spark, data_dir)
    return loading.database_summary(p.games, p.fact)


def top_latest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five games with the highest latest average."""
    return loading.top_latest_games(loading.latest_player_data(Panel(spark, data_dir).named))


def database_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines to print after a load: totals, year range and top games."""
    p = Panel(spark, data_dir)
    named = loading.named_history(p.shared_trimmed, p.as_of)
    return reports.database_report(loading.database_summary(p.games, p.fact),
                                   loading.top_latest_games(loading.latest_player_data(named)))


def first_year_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids first observed in 2012."""
    p = Panel(spark, data_dir)
    return loading.first_year_cohort(loading.player_history(p.trimmed, p.as_of), COHORT_YEAR)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every first-year cohort keeps its players, by months since each game's start."""
    p = Panel(spark, data_dir)
    return cohorts.cohort_retention(loading.player_history(p.trimmed, p.as_of))


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole history of the 2012 cohort."""
    return loading.cohort_history(Panel(spark, data_dir).named, COHORT_YEAR)


def tracked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named history of every game with any history."""
    return loading.tracked_history(Panel(spark, data_dir).named)


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological position of every named row."""
    return loading.ordered_history(Panel(spark, data_dir).named)


def chart_year_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows of the first five names."""
    return loading.chart_year_scatter(Panel(spark, data_dir).named)


def chart_cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered monthly series of the 2012 cohort."""
    return loading.chart_cohort_lines(loading.cohort_rows(Panel(spark, data_dir).named, COHORT_YEAR))


# Expected-result SQL (DuckDB dialect) over views named like the tables; the tests
# compare each job with it. The shared CTEs spell out the chain once.

_MONTHS_LOWER = ("['january','february','march','april','may','june','july','august',"
                 "'september','october','november','december']")
_MONTHS_EXACT = ("['January','February','March','April','May','June','July','August',"
                 "'September','October','November','December']")
_STRICT_RE = ("(?i)(january|february|march|april|may|june|july|august|september|october|"
              "november|december) +[0-9]{4}")

STRICT_DATE_SQL = (
    f"CASE WHEN regexp_full_match(month, '{_STRICT_RE}') "
    "THEN make_date(CAST(regexp_extract(month, '([0-9]{4})$', 1) AS INTEGER), "
    f"CAST(list_position({_MONTHS_LOWER}, lower(regexp_extract(month, '^([A-Za-z]+)', 1))) AS INTEGER), 1) END")

_TOKENS = "string_split_regex(trim(month, ' \t\n\r'), '\\s+')"
YEAR_SQL = (f"CASE WHEN contains(month, 'Last 30 Days') THEN 2027 "
            f"WHEN regexp_full_match(coalesce({_TOKENS}[2], ''), '[+-]?[0-9]+') "
            f"THEN CAST({_TOKENS}[2] AS INTEGER) END")
MONTH_NUM_SQL = (f"CASE WHEN contains(month, 'Last 30 Days') THEN 1 "
                 f"WHEN regexp_full_match(coalesce({_TOKENS}[2], ''), '[+-]?[0-9]+') "
                 f"THEN CAST(coalesce(nullif(list_position({_MONTHS_EXACT}, {_TOKENS}[1]), 0), 1) AS INTEGER) END")

CHAIN_SQL = f"""
cur AS (
  SELECT appid, game_name, month, avg_players, peak_players, run_id, fetched_at
  FROM (SELECT DISTINCT * FROM history_exports WHERE month IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY appid, month ORDER BY fetched_at DESC, run_id DESC,
          avg_players DESC NULLS LAST, peak_players DESC NULLS LAST, game_name ASC NULLS LAST) = 1),
num AS (
  SELECT *, row_number() OVER w AS rn,
         sum(CASE WHEN avg_players >= 500 AND NOT isnan(avg_players) THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS hits
  FROM (SELECT *, {STRICT_DATE_SQL} AS date FROM cur WHERE game_name IS NOT NULL)
  WINDOW w AS (PARTITION BY game_name ORDER BY date NULLS LAST, month NULLS LAST, appid NULLS LAST,
               avg_players NULLS LAST, peak_players NULLS LAST)),
flags AS (
  SELECT *, rn >= coalesce(min(CASE WHEN hits = 2 THEN rn - 1 END) OVER (PARTITION BY game_name), 1) AS kept
  FROM num),
trimmed AS (SELECT appid, game_name, month, avg_players, peak_players, date FROM flags WHERE kept),
games AS (SELECT DISTINCT appid, game_name FROM trimmed),
fact AS (
  SELECT * FROM (SELECT appid, month, avg_players, peak_players, {YEAR_SQL} AS year,
                        {MONTH_NUM_SQL} AS month_num, date FROM trimmed)
  WHERE year IS NOT NULL AND month_num IS NOT NULL),
named AS (SELECT g.game_name, f.* FROM games g JOIN fact f USING (appid))
"""


def _with(select: str) -> str:
    return f"WITH {CHAIN_SQL} {select}"


CLEAN_HISTORY_SQL = _with("SELECT * FROM trimmed")

CLEANING_REPORT_SQL = _with("""
SELECT game_name, false AS is_total, count(*) AS rows_before, count(*) FILTER (WHERE kept) AS rows_after,
       count(*) FILTER (WHERE NOT kept) AS rows_removed FROM flags GROUP BY game_name
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE kept), count(*) FILTER (WHERE NOT kept) FROM flags
""")

DATE_COVERAGE_SQL = _with("""
SELECT game_name, strftime(min(date), '%B %Y') AS first_month, strftime(max(date), '%B %Y') AS last_month,
       count(date) AS dated_rows
FROM trimmed GROUP BY game_name
""")

SERIES_HEAD_TAIL_SQL = _with("""
SELECT game_name, side, CAST(pos AS INTEGER) AS pos, appid, month, date, avg_players, peak_players FROM (
  SELECT *, 'head' AS side, row_number() OVER (PARTITION BY game_name ORDER BY date NULLS LAST,
         month NULLS LAST, appid NULLS LAST, avg_players NULLS LAST, peak_players NULLS LAST) AS pos FROM trimmed
  UNION ALL
  SELECT *, 'tail', row_number() OVER (PARTITION BY game_name ORDER BY date DESC NULLS FIRST,
         month DESC NULLS FIRST, appid DESC NULLS FIRST, avg_players DESC NULLS FIRST,
         peak_players DESC NULLS FIRST) FROM trimmed)
WHERE pos <= 5
""")

BEFORE_AFTER_PREVIEW_SQL = _with("""
SELECT game_name, stage, CAST(pos AS INTEGER) AS pos, month, avg_players, peak_players FROM (
  SELECT *, 'before' AS stage, row_number() OVER (PARTITION BY game_name ORDER BY month NULLS LAST,
         appid NULLS LAST, avg_players NULLS LAST, peak_players NULLS LAST) AS pos FROM flags
  UNION ALL
  SELECT *, 'after', row_number() OVER (PARTITION BY game_name ORDER BY month NULLS LAST,
         appid NULLS LAST, avg_players NULLS LAST, peak_players NULLS LAST) FROM flags WHERE kept)
WHERE pos <= 5
""")

CHART_GAME_TRENDS_SQL = _with("""
SELECT game_name, appid, month, date, m.measure, m.value,
       strftime(min(date) OVER (PARTITION BY game_name), '%B %Y') AS first_month,
       strftime(max(date) OVER (PARTITION BY game_name), '%B %Y') AS last_month
FROM (SELECT *, unnest([{'measure': 'avg_players', 'value': avg_players},
                        {'measure': 'peak_players', 'value': CAST(peak_players AS DOUBLE)}]) AS m
      FROM trimmed WHERE date IS NOT NULL)
""")

GAMES_DIMENSION_SQL = _with("SELECT * FROM games")
LOAD_HISTORY_TABLES_SQL = _with("SELECT * FROM fact")
HISTORY_WITH_NAMES_SQL = _with("SELECT * FROM named")

LATEST_PLAYER_DATA_SQL = _with("""
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
QUALIFY (year, month_num) = max((year, month_num)) OVER (PARTITION BY appid)
""")

LATEST_PLAYER_DATA_LITERAL_SQL = _with("""
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
QUALIFY year = max(year) OVER (PARTITION BY appid) AND month_num = max(month_num) OVER (PARTITION BY appid)
""")

TOP_GAMES_AVG_SQL = _with("""
SELECT game_name, appid, avg(avg_players) AS avg_avg_players, max(peak_players) AS max_peak_players,
       count(*) AS months_tracked FROM named GROUP BY appid, game_name
""")

YEARLY_TRENDS_SQL = _with("""
SELECT game_name, year, avg(avg_players) AS avg_players_year, max(peak_players) AS peak_players_year
FROM named WHERE year IS NOT NULL GROUP BY appid, game_name, year
""")

DATABASE_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM games) AS games, count(*) AS records, min(year) AS min_year,
       max(year) AS max_year FROM fact
""")

TOP_LATEST_GAMES_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY avg_players DESC NULLS LAST, appid, game_name, month) AS INTEGER)
       AS place, game_name, avg_players
FROM (SELECT * FROM named QUALIFY (year, month_num) = max((year, month_num)) OVER (PARTITION BY appid))
ORDER BY avg_players DESC NULLS LAST, appid, game_name, month LIMIT 5
""")

FIRST_YEAR_COHORT_SQL = _with("""
SELECT appid, CAST(min(year) AS INTEGER) AS first_year FROM fact GROUP BY appid HAVING min(year) = 2012
""")

COHORT_HISTORY_SQL = _with("""
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
WHERE appid IN (SELECT appid FROM fact GROUP BY appid HAVING min(year) = 2012)
""")

TRACKED_HISTORY_SQL = _with("""
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
WHERE appid IN (SELECT appid FROM fact)
""")

ORDERED_HISTORY_SQL = _with("""
SELECT game_name, CAST(row_number() OVER (PARTITION BY game_name ORDER BY year NULLS LAST,
       month_num NULLS LAST, month NULLS LAST, appid NULLS LAST, avg_players NULLS LAST,
       peak_players NULLS LAST) AS INTEGER) AS pos,
       appid, month, avg_players, peak_players, year, month_num FROM named
""")

CHART_YEAR_SCATTER_SQL = _with("""
SELECT game_name, year, avg_players FROM named
WHERE game_name IN (SELECT DISTINCT game_name FROM named ORDER BY game_name LIMIT 5)
""")

CHART_COHORT_LINES_SQL = _with("""
SELECT game_name, CAST(row_number() OVER (PARTITION BY game_name ORDER BY year NULLS LAST,
       month_num NULLS LAST, month NULLS LAST, appid NULLS LAST, avg_players NULLS LAST,
       peak_players NULLS LAST) AS INTEGER) AS point, year, month_num, avg_players
FROM named WHERE appid IN (SELECT appid FROM fact GROUP BY appid HAVING min(year) = 2012)
""")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each trimmed series."""
    return cleaning.series_gaps(Panel(spark, data_dir).trimmed)


SERIES_GAPS_SQL = _with("""
SELECT r.game_name, CAST(m.missing_month AS DATE) AS missing_month, r.first_month, r.last_month
FROM (SELECT game_name, min(date) AS first_month, max(date) AS last_month FROM trimmed
      WHERE date IS NOT NULL GROUP BY game_name) r,
     LATERAL (SELECT unnest(generate_series(r.first_month, r.last_month, INTERVAL 1 MONTH)) AS missing_month) m
WHERE NOT EXISTS (SELECT 1 FROM trimmed t WHERE t.game_name = r.game_name AND t.date = CAST(m.missing_month AS DATE))
""")

COHORT_RETENTION_SQL = _with("""
, cohorts AS (SELECT appid, min(year) AS cohort FROM fact GROUP BY appid),
points AS (SELECT appid, date, max(avg_players) AS players FROM fact
           WHERE date IS NOT NULL AND avg_players IS NOT NULL AND NOT isnan(avg_players) GROUP BY appid, date),
aged AS (SELECT appid, date_diff('month', min(date) OVER w, date) AS age, players,
                first_value(players) OVER (w ORDER BY date) AS start FROM points WINDOW w AS (PARTITION BY appid))
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(age AS INTEGER) AS age, count(*) AS games, sum(players) AS players,
       median(players / start) FILTER (WHERE start <> 0) AS median_retention
FROM aged JOIN cohorts ON aged.appid IS NOT DISTINCT FROM cohorts.appid GROUP BY ALL
""")

_PLAYERS_SQL = f"""
, players AS (
  SELECT date, appid, game_name, avg_players FROM (SELECT *, {STRICT_DATE_SQL} AS date FROM cur)
  WHERE date IS NOT NULL AND avg_players IS NOT NULL AND NOT isnan(avg_players)
  QUALIFY row_number() OVER (PARTITION BY date, appid ORDER BY fetched_at DESC, run_id DESC, avg_players DESC,
          game_name NULLS LAST) = 1)
"""

MARKET_GROWTH_SQL = _with(f"""{_PLAYERS_SQL},
now AS (SELECT n.date, count(*) AS games, sum(n.avg_players) AS players, coalesce(sum(p.avg_players), 0) AS stayed_before,
               coalesce(sum(n.avg_players) FILTER (WHERE p.date IS NOT NULL), 0) AS stayed_now,
               coalesce(sum(n.avg_players) FILTER (WHERE p.date IS NULL), 0) AS entered
        FROM players n LEFT JOIN players p ON p.appid IS NOT DISTINCT FROM n.appid AND p.date + INTERVAL 1 MONTH = n.date
        GROUP BY n.date),
gone AS (SELECT CAST(p.date + INTERVAL 1 MONTH AS DATE) AS date, sum(p.avg_players) AS vanished
         FROM players p LEFT JOIN players n ON p.appid IS NOT DISTINCT FROM n.appid AND p.date + INTERVAL 1 MONTH = n.date
         WHERE n.date IS NULL GROUP BY ALL)
SELECT date, games, players, stayed_before, stayed_now, entered, coalesce(vanished, 0) AS vanished,
       100 * (stayed_now - stayed_before) / nullif(stayed_before, 0) AS growth
FROM now LEFT JOIN gone USING (date)
""")

_PLAIN_NAME_SQL = "nullif(trim(regexp_replace(lower(game_name), '[ \\t\\r\\n]+', ' ', 'g')), '')"

WATCHLIST_REPORT_SQL = _with(f"""{_PLAYERS_SQL},
ranked AS (SELECT *, rank() OVER (PARTITION BY date ORDER BY avg_players DESC) AS place FROM players),
latest AS (SELECT * FROM ranked QUALIFY date = max(date) OVER (PARTITION BY appid)),
entries AS (SELECT DISTINCT entry_id, game_name, owner, {_PLAIN_NAME_SQL} AS name FROM watchlist),
names AS (SELECT DISTINCT appid, {_PLAIN_NAME_SQL} AS name FROM history_exports WHERE appid IS NOT NULL)
SELECT e.entry_id, e.game_name, e.owner, n.appid, l.game_name AS current_name, l.date, l.avg_players, l.place,
       m.avg_players AS prev_avg_players, y.avg_players AS year_ago_avg_players
FROM entries e LEFT JOIN names n USING (name) LEFT JOIN latest l ON l.appid = n.appid
LEFT JOIN players m ON m.appid = n.appid AND m.date + INTERVAL 1 MONTH = l.date
LEFT JOIN players y ON y.appid = n.appid AND y.date + INTERVAL 12 MONTH = l.date
""")
