import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from trendline.operators import exports as ops
from trendline.sources.tables import read_table, table_path
from trendline.streaming import jobs


def split_files(src_file, out_dir, parts, seed):
    """Shuffle the rows of one Parquet file and write them as ``parts`` files."""
    table = pq.read_table(src_file)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def same(a, b):
    cols = a.columns
    b = b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_stream_survives_restart_and_replay(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-exports-")
    staged = split_files(table_path(odd_dir, "history_exports"), os.path.join(work, "staged"), 6, seed=3)
    src = os.path.join(work, "src")
    os.makedirs(src)
    for p in staged[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    out = os.path.join(work, "out")
    first = jobs.ingest_exports(spark, src, out, max_files=1)
    assert first.count() > 0
    # Restart with the rest of the files, plus one file delivered a second time.
    for p in staged[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    os.link(staged[1], os.path.join(src, "replayed-001.parquet"))
    result = jobs.ingest_exports(spark, src, out, max_files=2)
    expected = ops.current_history(read_table(spark, odd_dir, "history_exports"))
    assert same(expected, result)


def test_live_players_stream_matches_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-live-")
    src = os.path.join(work, "src")
    split_files(table_path(odd_dir, "history_exports"), src, 5, seed=11)
    result = jobs.ingest_live_players(spark, src, os.path.join(work, "out"), max_files=1)
    expected = ops.live_players(read_table(spark, odd_dir, "history_exports"))
    assert same(expected, result)


def test_page_stream_keeps_no_pages_in_memory(spark, sf_small, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch of pages may be larger than memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", refuse)
    out = tempfile.mkdtemp(prefix="stream-pages-")
    jobs.run_page_stream(spark, table_path(sf_small, "chart_pages"), read_table(spark, sf_small, "crawl_runs"), out)
    assert jobs.harvested(spark, out).count() > 0


def test_page_stream_decodes_few_pages_at_once(spark, sf_small, monkeypatch):
    """Thousands of whole pages decoded together for each core would fill an executor."""
    name, seen = "spark.sql.parquet.columnarReaderBatchSize", []
    before, items = spark.conf.get(name), jobs.parse.page_items

    def watched(pages):
        seen.append(int(spark.conf.get(name)))
        return items(pages)

    monkeypatch.setattr(jobs.parse, "page_items", watched)
    out = tempfile.mkdtemp(prefix="stream-pages-")
    jobs.run_page_stream(spark, table_path(sf_small, "chart_pages"), read_table(spark, sf_small, "crawl_runs"), out)
    assert seen and max(seen) <= 64
    assert spark.conf.get(name) == before
