"""Structured Streaming versions of the export ingest and the page harvest.

Exports: the stream is reduced by a stateful ``min_by`` aggregation keyed by
(appid, month); the state store holds the current version of every key and is
checkpointed with the stream, so late or repeated rows are merged by
``fetched_at`` and never by arrival. In update mode each micro-batch emits only
the keys it changed; ``foreachBatch`` writes them to the partition of that
batch id, replacing it on replay, so the sink is exactly-once. The maintained
table is the newest batch's row per key.

Pages: each micro-batch is parsed once and its items are appended to a store
partitioned by batch_id, again replaced on replay. The harvest and the health
counts of the runs touched by the batch are then recomputed from the stores and
replace those runs' output partitions, so listing pages and game pages of one
run may arrive in any order and in any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.operators import exports as export_ops
from trendline.operators import harvest as hv
from trendline.sources import pages as parse
from trendline.sources import schemas, tables
from trendline.sources.tables import read_table


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema; ``path`` may be a file or a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob on the last character matches the path whether it is a file or a folder.
    return reader.parquet(path.rstrip("/")[:-1] + "[" + path.rstrip("/")[-1] + "]")


def _run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_upsert_stream(source: DataFrame, keys: list[str], columns: list[str], out_dir: str,
                      checkpoint: str) -> None:
    """Process every available export row into the change log under ``out_dir``."""
    winners = (source.groupBy(*keys)
               .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), export_ops.newest_version_key()).alias("w"))
               .select("w.*"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/changes"))

    query = (winners.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run_until_caught_up(query)


def maintained_table(spark: SparkSession, out_dir: str, keys: list[str], columns: list[str], schema) -> DataFrame:
    """The upserted table: per key, the row of the newest batch that changed it."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    changes = tables.read_parquet_or_empty(spark, f"{out_dir}/changes", with_batch)
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return changes.groupBy(*keys).agg(newest.alias("w")).select("w.*")


def ingest_exports(spark: SparkSession, exports_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the current history up to date from a stream of export files."""
    source = stream_source(spark, exports_path, schemas.HISTORY_EXPORTS, max_files)
    run_upsert_stream(source.where(F.col("month").isNotNull()), ["appid", "month"], schemas.HISTORY_COLUMNS,
                      out_dir, f"{out_dir}/_checkpoint")
    return maintained_table(spark, out_dir, ["appid", "month"], schemas.HISTORY_COLUMNS,
                            schemas.HISTORY_EXPORTS)


LIVE_COLUMNS = ["appid", "game_name", "avg_players", "peak_players", "fetched_at"]


def ingest_live_players(spark: SparkSession, exports_path: str, out_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep the newest 'Last 30 Days' figures per game from a stream of export files."""
    source = stream_source(spark, exports_path, schemas.HISTORY_EXPORTS, max_files)
    live = source.where(F.col("month") == F.lit("Last 30 Days"))
    run_upsert_stream(live, ["appid"], LIVE_COLUMNS, out_dir, f"{out_dir}/_checkpoint")
    schema = schemas.HISTORY_EXPORTS
    live_schema = type(schema)([schema[c] for c in LIVE_COLUMNS])
    return maintained_table(spark, out_dir, ["appid"], LIVE_COLUMNS, live_schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> T.StructType:
    """Replace this batch's partition of a log table; return the stored schema.

    Each task writes its rows sorted by run_id into the batch's one folder, so
    Parquet row-group statistics let later reads skip other runs.
    """
    stored = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (stored.sortWithinPartitions("run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return stored.schema


RUN_INDEX = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("batch_id", T.LongType())])


def _newest_per_run(spark: SparkSession, out_dir: str, rows: DataFrame) -> DataFrame:
    """Rows of each run from the newest batch that recomputed it.

    The newest batch comes from the index of runs each batch touched, so a run
    whose latest recomputation produced no rows correctly has none.
    """
    index = tables.read_parquet_or_empty(spark, f"{out_dir}/store/runs", RUN_INDEX)
    newest = index.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["run_id", "batch_id"], "left_semi").drop("batch_id")


def run_page_stream(spark: SparkSession, pages_path: str, runs: DataFrame, out_dir: str,
                    max_files: int | None = None) -> None:
    """Process every available page file: parse, store, and recompute the touched runs.

    Per micro-batch: the items of its pages are appended to a log partitioned
    by batch id, with an index of the runs each batch holds. Only the items are
    stored, and no page is kept in memory, so a batch may be of any size.
    The runs touched by the batch are then recomputed from exactly the batches
    that hold them (partition pruning on batch id), and their harvest rows and
    health counts are appended to output logs. Replaying a batch replaces its
    partitions, so output is exactly-once.
    """
    source = stream_source(spark, pages_path, schemas.CHART_PAGES, max_files)
    store = {name: f"{out_dir}/store/{name}" for name in ("items", "runs")}

    def process(batch: DataFrame, batch_id: int) -> None:
        schema = _write_batch(parse.page_items(parse.classify(tables.spread(batch))), store["items"], batch_id)
        items = tables.read_parquet_or_empty(spark, store["items"], schema)
        new_runs = items.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        index = tables.read_parquet_or_empty(spark, store["runs"], _write_batch(new_runs, store["runs"], batch_id))
        touched = index.where(F.col("batch_id") == batch_id).select("run_id")
        holding = index.join(touched, "run_id", "left_semi").select("batch_id").distinct()
        items = items.join(holding, "batch_id", "left_semi").drop("batch_id").join(touched, "run_id", "left_semi")
        pages_seen, anchors, candidates = parse.pages_of(items), parse.anchors_of(items), parse.rows_of(items)
        entries = hv.counted_entries(anchors, runs)
        _write_batch(hv.harvest_history(entries, candidates), f"{out_dir}/harvest", batch_id)
        health = hv.crawl_health(runs.join(touched, "run_id", "left_semi"), pages_seen, entries, candidates)
        _write_batch(health, f"{out_dir}/health", batch_id)

    # The source reads its files with the settings of this session, for as long as the stream runs.
    with tables.few_rows_at_once(spark):
        query = (source.writeStream.foreachBatch(process)
                 .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
        _run_until_caught_up(query)


def harvested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accumulated harvest: each run's rows from its newest recomputation."""
    schema = T.StructType([f for f in schemas.HARVEST.fields] + [T.StructField("batch_id", T.LongType())])
    rows = tables.read_parquet_or_empty(spark, f"{out_dir}/harvest", schema)
    return _newest_per_run(spark, out_dir, rows).select(*hv.HARVEST_COLUMNS)


def health(spark: SparkSession, out_dir: str, runs: DataFrame) -> DataFrame:
    """Health counts of every run; runs without pages so far count zero."""
    counts = [c for c in hv.HEALTH_COLUMNS if c not in ("run_id", "stopped")]
    schema = T.StructType([T.StructField("run_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in counts]
                          + [T.StructField("stopped", T.BooleanType()), T.StructField("batch_id", T.LongType())])
    stored = _newest_per_run(spark, out_dir, tables.read_parquet_or_empty(spark, f"{out_dir}/health", schema)
                             ).select("run_id", *counts)
    out = runs.select("run_id", F.col("finished_at").isNull().alias("stopped")).join(stored, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "stopped")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into a maintained current history; return the table."""
    out = tables.new_work_dir(spark, "stream_export_ingest")
    return ingest_exports(spark, tables.table_path(data_dir, "history_exports"), out)


def stream_live_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into the newest 'Last 30 Days' figures per game."""
    out = tables.new_work_dir(spark, "stream_live_players")
    return ingest_live_players(spark, tables.table_path(data_dir, "history_exports"), out)


def stream_page_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages into the accumulated harvest; return it."""
    out = tables.new_work_dir(spark, "stream_page_harvest")
    run_page_stream(spark, tables.table_path(data_dir, "chart_pages"), read_table(spark, data_dir, "crawl_runs"), out)
    return harvested(spark, out)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages into maintained crawl health counts; return them."""
    out = tables.new_work_dir(spark, "stream_crawl_health")
    runs = read_table(spark, data_dir, "crawl_runs")
    run_page_stream(spark, tables.table_path(data_dir, "chart_pages"), runs, out)
    return health(spark, out, runs)
