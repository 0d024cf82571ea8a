"""Explicit schemas of the stored tables and of the intermediate panels.

Reading with a fixed schema avoids inference passes over large inputs and
makes a drifted file fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("game_limit", T.IntegerType()),
    T.StructField("resumed_from", T.LongType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("agent", T.StringType()),
])

CHART_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

HISTORY_EXPORTS = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("avg_players", T.DoubleType()),
    T.StructField("peak_players", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WATCHLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("owner", T.StringType()),
])

MODEL_SPECS = T.StructType([
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("window", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("standardize", T.BooleanType()),
    T.StructField("min_rows", T.IntegerType()),
])

TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "chart_pages": CHART_PAGES,
    "history_exports": HISTORY_EXPORTS,
    "watchlist": WATCHLIST,
    "model_specs": MODEL_SPECS,
}

# Raw monthly history as the crawler produces it, one row per game and label.
RAW_HISTORY = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("avg_players", T.DoubleType()),
    T.StructField("peak_players", T.LongType()),
])

# History CSV files by run; only trimmed files have the date.
RUN_CSV = T.StructType([*RAW_HISTORY.fields, T.StructField("date", T.DateType()), T.StructField("run_id", T.LongType())])

HISTORY_COLUMNS = [f.name for f in HISTORY_EXPORTS.fields]
RAW_COLUMNS = [f.name for f in RAW_HISTORY.fields]

# Raw history harvested from stored pages, with run_id last as the partition column.
HARVEST = T.StructType([
    T.StructField("listing_page_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("appid", T.LongType()), T.StructField("game_name", T.StringType()),
    T.StructField("month", T.StringType()), T.StructField("avg_players", T.DoubleType()),
    T.StructField("peak_players", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])
