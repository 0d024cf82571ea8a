"""From the CSV files of crawler runs to loaded tables.

Every run has its own history file, raw or already trimmed. Runs never mix:
each is trimmed on its own, and its games and history rows keep its ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.operators import cleaning, loading
from trendline.plans.history import AS_OF, RUN_LENGTH, THRESHOLD
from trendline.sources import schemas, tables

RUN = ("run_id",)


def write_run_csv(rows: DataFrame, path: str) -> None:
    """Write history rows as CSV files, a folder for each ``run_id``; a large run gets several files."""
    tables.write_csv(rows.hint("rebalance", *RUN), path, partition_by=[*RUN])


def read_run_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw or trimmed history files by run; ``date`` comes from the month where a file has none."""
    rows = tables.read_csv(spark, path, schemas.RUN_CSV)
    return rows.withColumn("date", F.coalesce("date", labels.label_to_date("month")))


def load_runs(spark: SparkSession, csv_path: str, out_dir: str, as_of=AS_OF, threshold: float = THRESHOLD,
              k: int = RUN_LENGTH) -> dict[str, DataFrame]:
    """Trim the files under ``csv_path``, write them as ``cleaned`` CSV and load the tables from that.

    ``games`` and ``player_history`` are replaced in full, so loading again adds
    no duplicates, and the summary views are published by run. Trimmed files
    give the same tables as raw ones.
    """
    kept = cleaning.trim_flags(read_run_csv(spark, csv_path), threshold, k, within=RUN).where("kept")
    write_run_csv(kept.select(*RUN, *schemas.RAW_COLUMNS, "date"), f"{out_dir}/cleaned")
    cleaned = read_run_csv(spark, f"{out_dir}/cleaned")
    loaded = {"games": loading.games_dimension(cleaned, RUN), "player_history": loading.player_history(cleaned, as_of, RUN)}
    for name, rows in loaded.items():
        tables.overwrite_parquet(rows, f"{out_dir}/{name}")
        loaded[name] = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")
    loading.publish_views(spark, loaded["games"], loaded["player_history"], RUN)
    return loaded


def csv_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's exported history through CSV files into tables; returns the history with names."""
    out = tables.new_work_dir(spark, "csv_to_tables")
    exports = tables.read_table(spark, data_dir, "history_exports")
    write_run_csv(exports.select(*RUN, *schemas.RAW_COLUMNS), f"{out}/raw")
    loaded = load_runs(spark, f"{out}/raw", out)
    return loading.history_with_names(loaded["player_history"], loaded["games"], RUN)
