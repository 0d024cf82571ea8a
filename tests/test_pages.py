import collections
import html

import pytest
from pyspark.sql import functions as F

from tests import page_walker as ref
from tests.oracle import canon
from trendline.sources import tables


@pytest.fixture(scope="module")
def walked(spark, odd_dir):
    pages = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/chart_pages.parquet").collect()]
    runs = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/crawl_runs.parquet").collect()]
    return ref.harvest(pages, runs), runs


def bag(rows):
    return collections.Counter(canon(tuple(r)) for r in rows)


def test_more_pages_give_more_tasks_not_larger_ones(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50)), lambda k: F.sha2(F.concat_ws(":", "id", k), 256)), "")
    pages = spark.range(0, 3000, numPartitions=3).select("id", text.alias("html"))
    with tables.setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"):
        sizes = tables.spread(pages).groupBy(F.spark_partition_id().alias("part")).agg(
            F.count("html").alias("pages"), F.min(F.length("html"))).collect()
    assert len(sizes) > spark.sparkContext.defaultParallelism
    assert sum(r.pages for r in sizes) == 3000
