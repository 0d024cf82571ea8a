"""Benchmark decontamination: find benchmark passages in training documents.

Every run of ten normalised benchmark words goes into a hash set that is
broadcast while it is small; the documents are scanned once, and each hash hit
is verified against the words themselves. Documents can then be dropped, or
only the hit words be cut out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.text import item_words, text_or_empty, window_hashes
from trendline.sources.tables import cut_lineage, table_path

WINDOW = 10
#: Larger hash sets are joined by a shuffle instead of a broadcast (about 100 bytes each).
MAX_BROADCAST_WINDOWS = 1_000_000
ADDED = ("n_words", "n_hit", "hit_items", "hit_ranges")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of all items, each with its words and the items that hold it.

    An item shorter than the window is one window of its own length. Items
    without words or without an id have none.
    """
    items = (benchmark.filter(F.col("item_id").isNotNull())
             .select("item_id", item_words(text_or_empty()).alias("_words")))
    starts = F.sequence(F.lit(1), F.size("_words") - (window - 1))
    full = items.filter(F.size("_words") >= window).select(
        "item_id", F.explode(F.transform(starts, lambda i: F.slice("_words", i, window))).alias("_item_words"))
    short = items.filter(F.size("_words").between(1, window - 1)).select("item_id", F.col("_words").alias("_item_words"))
    return (full.union(short).groupBy("_item_words").agg(F.collect_set("item_id").alias("_items"))
            .withColumn("_length", F.size("_item_words")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_items`` and ``hit_ranges`` to every document.

    ``hit_ranges`` are the word positions (start, exclusive end) of every
    window found, ``n_hit`` the number of words they cover together, and
    ``hit_items`` the ids of the items found. NULL texts have no words. Rows
    may share an id or have none: each is verified against its own words.
    Existing columns with the added names are replaced.
    """
    docs = docs.drop(*ADDED)
    known = cut_lineage(benchmark_windows(benchmark, window))
    sizes = {r["_length"]: r["count"] for r in known.groupBy("_length").count().collect()}  # at most one row a length
    split = docs.select(F.col(id_col).alias("_id"), item_words(text_or_empty(text)).alias("_words"))
    hits = None
    for length, count in sorted(sizes.items()) or [(window, 0)]:
        hashed = known.filter(F.col("_length") == length).select(
            "_item_words", "_items", window_hashes(F.col("_item_words"), length)[0].alias("_item_hash"))
        if count <= MAX_BROADCAST_WINDOWS:
            hashed = F.broadcast(hashed)
        # Only positions and hashes leave the text; copying its words to each row would cost their square.
        runs = split.select(
            "_id", F.posexplode_outer(window_hashes(F.col("_words"), length)).alias("_start", "_hash"))
        found = runs.join(hashed, F.col("_hash") == F.col("_item_hash")).select(
            "_id", F.struct(F.col("_start").alias("start"), (F.col("_start") + length).alias("end"),
                            F.col("_item_words").alias("words"), F.col("_items").alias("items")).alias("hit"))
        hits = found if hits is None else hits.union(found)
    hits = hits.groupBy("_id").agg(F.sort_array(F.collect_set("hit")).alias("_hits"))
    words = docs.withColumn("_words", item_words(text_or_empty(text)))
    verified = words.join(hits, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.coalesce(F.filter("_hits", lambda h: F.slice("_words", h["start"] + 1, h["end"] - h["start"]) == h["words"]),
                   F.array()).alias("_hits"))
    covered = F.aggregate(
        "_hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda state, h: F.struct(F.greatest(state["end"], h["end"]).alias("end"),
                                  (state["n"] + F.greatest(h["end"] - F.greatest(state["end"], h["start"]), F.lit(0)))
                                  .alias("n")), lambda state: state["n"])
    return verified.select(
        *docs.columns, "n_words", covered.cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["items"]))).alias("hit_items"),
        F.transform("_hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))).alias("hit_ranges"))


def without_words(text: Column, ranges: Column) -> Column:
    """``text`` without the words in ``ranges`` and the gap after each of them."""
    letters = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    words = F.regexp_extract_all(text, F.lit(letters), F.lit(0))
    gaps = F.split(text, letters, -1)
    kept = F.zip_with(F.transform(words, lambda word, i: F.struct(
        word.alias("word"), F.exists(ranges, lambda r: (r["start"] <= i) & (i < r["end"])).alias("hit"))),
        F.slice(gaps, 2, F.size(words)), lambda w, gap: F.when(w["hit"], "").otherwise(F.concat(w["word"], gap)))
    return F.concat(gaps[0], F.array_join(kept, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                  cut_words: bool = False, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated documents, or with only the hit words cut out.

    Documents that hold no benchmark window stay exactly as they are, with all
    their columns. NULL texts are kept, and repeated rows are judged singly.
    """
    own = {c: f"_own_{c}" if c in ADDED else c for c in docs.columns}
    found = contamination(docs.withColumnsRenamed(own), benchmark, own[id_col], own[text], window)
    content = F.col(own[text])
    if not cut_words:
        found = found.filter(F.col("n_hit") == 0)
    else:
        content = F.when(F.col("n_hit") > 0, without_words(content, F.col("hit_ranges"))).otherwise(content)
    return found.select(*((content if c == text else F.col(name)).alias(c) for c, name in own.items()))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and to which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    ids = F.array_join(F.sort_array(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
