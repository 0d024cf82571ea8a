"""Jobs over the history exports. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendline.operators import exports as ops
from trendline.sources.tables import read_table

AS_OF = dt.date(2027, 1, 1)


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_exports")


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged current history: newest version per (appid, month label)."""
    return ops.current_history(_exports(spark, data_dir))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows unusable for loading, with every reason."""
    return ops.export_quarantine(_exports(spark, data_dir))


def duplicate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows appended more than once."""
    return ops.duplicate_export_rows(_exports(spark, data_dir))


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose figures changed between successive fetches."""
    return ops.history_revisions(_exports(spark, data_dir))


def export_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exporting crawl run: counts, fetch range, limit and stop flag."""
    return ops.export_run_summary(_exports(spark, data_dir), read_table(spark, data_dir, "crawl_runs"))


def renamed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids seen under more than one name."""
    return ops.renamed_games(_exports(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by more than one id."""
    return ops.shared_names(_exports(spark, data_dir))


def records_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows per game name."""
    return ops.records_per_game(_exports(spark, data_dir))


def top_games_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten names with the most exported rows."""
    return ops.top_games_by_records(_exports(spark, data_dir))


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct names and ids."""
    return ops.distinct_games(_exports(spark, data_dir))


def approx_fetched_games_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct games fetched per calendar month."""
    return ops.approx_fetched_games_by_month(_exports(spark, data_dir))


def month_label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict date of each distinct month label."""
    return ops.month_label_dates(_exports(spark, data_dir))


def month_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient year and month number of each distinct month label."""
    return ops.month_label_parts(_exports(spark, data_dir), AS_OF)


def label_parse_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels on which the two parsers disagree."""
    return ops.label_parse_disagreements(_exports(spark, data_dir), AS_OF)


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current history of the watched games."""
    current = ops.current_history(_exports(spark, data_dir))
    return ops.watchlist_history(read_table(spark, data_dir, "watchlist"), current)


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly averages per game."""
    return ops.approx_player_quantiles(ops.current_history(_exports(spark, data_dir)))


# Expected-result SQL (DuckDB dialect) over views named like the tables; the tests
# compare each job with it.

CURRENT_HISTORY_SQL = """
SELECT appid, game_name, month, avg_players, peak_players, run_id, fetched_at
FROM (SELECT DISTINCT * FROM history_exports WHERE month IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY appid, month
  ORDER BY fetched_at DESC, run_id DESC, avg_players DESC NULLS LAST,
           peak_players DESC NULLS LAST, game_name ASC NULLS LAST) = 1
"""

EXPORT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT appid, game_name, month, avg_players, peak_players, run_id, fetched_at,
         list_sort(list_filter([
           CASE WHEN month IS NULL OR NOT (contains(month, 'Last 30 Days') OR regexp_full_match(month,
             '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) +[0-9]{4}'))
             THEN 'bad_month' END,
           CASE WHEN avg_players IS NULL OR isnan(avg_players) THEN 'missing_average' END,
           CASE WHEN game_name IS NULL OR trim(regexp_replace(game_name, '\\s', '', 'g')) = '' THEN 'missing_name' END,
           CASE WHEN peak_players IS NULL THEN 'missing_peak' END,
           CASE WHEN coalesce(avg_players < 0, false) OR coalesce(peak_players < 0, false) THEN 'negative_count' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM history_exports) WHERE len(reasons) > 0
"""

DUPLICATE_EXPORT_ROWS_SQL = """
SELECT appid, game_name, month, avg_players, peak_players, run_id, fetched_at, count(*) AS copies
FROM history_exports GROUP BY ALL HAVING count(*) >= 2
"""

HISTORY_REVISIONS_SQL = """
SELECT appid, month, run_id, fetched_at, prev_avg_players, avg_players, prev_peak_players, peak_players
FROM (
  SELECT *, lag(avg_players) OVER w AS prev_avg_players, lag(peak_players) OVER w AS prev_peak_players,
         row_number() OVER w AS version
  FROM (SELECT DISTINCT * FROM history_exports WHERE month IS NOT NULL)
  WINDOW w AS (PARTITION BY appid, month ORDER BY fetched_at NULLS FIRST, run_id NULLS FIRST,
               avg_players NULLS FIRST, peak_players NULLS FIRST))
WHERE version > 1 AND (avg_players IS DISTINCT FROM prev_avg_players
                       OR peak_players IS DISTINCT FROM prev_peak_players)
"""

EXPORT_RUN_SUMMARY_SQL = """
SELECT r.run_id, r.export_file, r.game_limit, r.finished_at IS NULL AS stopped,
       coalesce(a.row_count, 0) AS row_count, coalesce(d.distinct_rows, 0) AS distinct_rows,
       coalesce(a.games, 0) AS games, a.first_fetched_at, a.last_fetched_at
FROM crawl_runs r
LEFT JOIN (SELECT run_id, count(*) AS row_count, count(DISTINCT appid) AS games,
                  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
           FROM history_exports GROUP BY run_id) a USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM history_exports)
           GROUP BY run_id) d USING (run_id)
WHERE r.export_file IS NOT NULL
"""

RENAMED_GAMES_SQL = """
SELECT appid, game_name, count(*) AS row_count, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM history_exports
WHERE game_name IS NOT NULL AND appid IN (
  SELECT appid FROM history_exports WHERE game_name IS NOT NULL
  GROUP BY appid HAVING count(DISTINCT game_name) >= 2)
GROUP BY appid, game_name
"""

SHARED_NAMES_SQL = """
SELECT game_name, count(DISTINCT appid) AS ids, list_sort(list(DISTINCT appid)) AS appids
FROM history_exports WHERE game_name IS NOT NULL
GROUP BY game_name HAVING count(DISTINCT appid) >= 2
"""

RECORDS_PER_GAME_SQL = """
SELECT game_name, count(*) AS records FROM history_exports
WHERE game_name IS NOT NULL GROUP BY game_name
"""

TOP_GAMES_BY_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, game_name) AS INTEGER) AS place, game_name, records
FROM (SELECT game_name, count(*) AS records FROM history_exports
      WHERE game_name IS NOT NULL GROUP BY game_name)
ORDER BY records DESC, game_name LIMIT 10
"""

DISTINCT_GAMES_SQL = """
SELECT count(DISTINCT game_name) AS names, count(DISTINCT appid) AS ids FROM history_exports
"""

MONTH_LABEL_DATES_SQL = """
SELECT month,
  CASE WHEN regexp_full_match(month, '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) +[0-9]{4}')
       THEN make_date(CAST(regexp_extract(month, '([0-9]{4})$', 1) AS INTEGER),
                      CAST(list_position(['january','february','march','april','may','june','july','august',
                                          'september','october','november','december'],
                                         lower(regexp_extract(month, '^([A-Za-z]+)', 1))) AS INTEGER), 1)
  END AS date,
  count(*) AS row_count
FROM history_exports WHERE month IS NOT NULL GROUP BY month
"""

_PARTS_SQL = """
  SELECT month,
    CASE WHEN contains(month, 'Last 30 Days') THEN 2027
         WHEN regexp_full_match(coalesce(string_split_regex(trim(month, ' \t\n\r'), '\\s+')[2], ''), '[+-]?[0-9]+')
         THEN CAST(string_split_regex(trim(month, ' \t\n\r'), '\\s+')[2] AS INTEGER) END AS year,
    CASE WHEN contains(month, 'Last 30 Days') THEN 1
         WHEN regexp_full_match(coalesce(string_split_regex(trim(month, ' \t\n\r'), '\\s+')[2], ''), '[+-]?[0-9]+')
         THEN coalesce(nullif(list_position(['January','February','March','April','May','June','July','August',
                                             'September','October','November','December'],
                                            string_split_regex(trim(month, ' \t\n\r'), '\\s+')[1]), 0), 1) END AS month_num
  FROM (SELECT DISTINCT month FROM history_exports WHERE month IS NOT NULL)
"""

MONTH_LABEL_PARTS_SQL = f"SELECT month, year, CAST(month_num AS INTEGER) AS month_num FROM ({_PARTS_SQL})"

LABEL_PARSE_DISAGREEMENTS_SQL = f"""
SELECT d.month, d.date, p.year, CAST(p.month_num AS INTEGER) AS month_num, d.row_count
FROM ({MONTH_LABEL_DATES_SQL}) d JOIN ({_PARTS_SQL}) p USING (month)
WHERE year(d.date) IS DISTINCT FROM p.year OR month(d.date) IS DISTINCT FROM p.month_num
"""

WATCHLIST_HISTORY_SQL = f"""
SELECT w.entry_id, c.game_name, c.appid, c.month, c.avg_players, c.peak_players, c.fetched_at
FROM watchlist w JOIN ({CURRENT_HISTORY_SQL}) c ON w.game_name = c.game_name
"""

LIVE_PLAYERS_SQL = """
SELECT appid, game_name, avg_players, peak_players, fetched_at
FROM (SELECT DISTINCT * FROM history_exports WHERE month = 'Last 30 Days')
QUALIFY row_number() OVER (
  PARTITION BY appid
  ORDER BY fetched_at DESC, run_id DESC, avg_players DESC NULLS LAST,
           peak_players DESC NULLS LAST, game_name ASC NULLS LAST) = 1
"""


def upsert_current_history(spark: SparkSession, store: str, new_rows: DataFrame) -> DataFrame:
    """Merge new export rows into the stored current history at ``store``.

    The merged table is checkpointed (materialised in the reliable checkpoint
    folder) before the store is replaced, so the overwrite never reads the
    files it deletes. Replaying rows that were already merged changes nothing.
    """
    from trendline.sources import schemas, tables
    current = tables.read_parquet_or_empty(spark, store, schemas.HISTORY_EXPORTS)
    merged = tables.cut_lineage(ops.merge_into_current(current, new_rows))
    tables.overwrite_parquet(merged, store)
    return spark.read.schema(schemas.HISTORY_EXPORTS).parquet(store)


def split_exports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write accepted and quarantined export rows apart; together they equal the input."""
    from trendline.sources import tables
    validated = ops.validate_exports(_exports(spark, data_dir))
    tables.overwrite_parquet(validated, f"{out_dir}/validated_exports", partition_by=None)
    stored = spark.read.parquet(f"{out_dir}/validated_exports")
    tables.overwrite_parquet(stored.where("size(reasons) = 0").drop("reasons"), f"{out_dir}/accepted_exports")
    tables.overwrite_parquet(stored.where("size(reasons) > 0"), f"{out_dir}/quarantined_exports")
    return {"accepted": spark.read.parquet(f"{out_dir}/accepted_exports"),
            "quarantined": spark.read.parquet(f"{out_dir}/quarantined_exports")}
