"""Readers and writers for the stored tables.

All readers take the folder that holds the tables as an argument and use the
explicit schemas in :mod:`trendline.sources.schemas`, so Parquet column
pruning and filter pushdown reach the scan. Writers always replace their
target in full, so a rerun never duplicates rows and leaves no stale ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored Parquet table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema=schemas.RAW_HISTORY) -> DataFrame:
    """Scan history CSV files with a header; empty fields and NaN become NULL.

    Text keeps its line breaks, quotes, backslashes and outer spaces. As a line
    break can stand inside a field, each file is read by one task. Columns
    that a file lacks at the end of its lines are NULL.
    """
    reader = (spark.read.schema(schema)
              .option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", True))
    # By default every folder is listed by a task of its own, which takes far longer than the listing.
    tasks = 4 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        found = reader.csv(path)
    return found.select(*(_filled(f) for f in schema.fields))


def _filled(field: T.StructField) -> Column:
    """The column with NULL for empty text and NaN."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        column = F.nullif(column, F.lit(""))
    elif isinstance(field.dataType, T.DoubleType):
        column = F.when(~F.isnan(column), column)
    return column.alias(field.name)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with ``schema``; a table never written reads as empty."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a CSV folder with the DataFrame; NULL, NaN and empty text are written as empty fields."""
    writer = (df.select(*(_filled(f) for f in df.schema.fields)).write.mode("overwrite")
              .option("header", True).option("escape", '"').option("quoteAll", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table in full, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal ``df`` out evenly when it arrives in fewer partitions than the cluster's parallelism.

    A table of large rows (stored HTML pages) can land in a few input splits,
    which would leave all CPU-heavy parsing to a few tasks. Adaptive execution
    sizes the new partitions, so a larger table gives more tasks, not larger
    ones. An input with many splits is returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < target else df


_LOCAL_ROOT: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. Only on a local master
    with no such setting (tests, a laptop) a private folder is made and set as
    the checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        root = tempfile.mkdtemp(prefix="trendline-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_ROOT[key] = root
    return _LOCAL_ROOT[key]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`work_root` for one run of ``job``."""
    return f"{work_root(spark)}/trendline/{job}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that start inside run with another session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def few_rows_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that start inside decode 64 rows of a file at once, not thousands, which matters where rows hold whole pages."""
    return setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "64")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet stage in the shared folder and read it back.

    Every later branch reads the stage instead of recomputing the upstream
    plan, and a lost executor costs a re-read rather than a recompute. Parquet
    keeps the stage columnar and compressed, unlike a serialized RDD checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    # Without its shuffle files, a chain of stages takes the disk of one.
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Like :func:`cut_lineage`, but dealt out by ``column``, so that a join on it need not shuffle the rows again.

    The name in the catalog only serves to write the buckets and is dropped at
    once; the files stay in the shared folder.
    """
    spark = df.sparkSession
    name = f"stage_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", new_work_dir(spark, "stage")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
