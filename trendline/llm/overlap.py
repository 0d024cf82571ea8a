"""Groups of near-duplicate texts by Jaccard similarity of their word shingles.

Two texts are linked when their sets of five-word shingles have a similarity of
at least 0.8; a group is everything reachable over links. Texts with equal sets
are merged first. Signature bands then say which texts could be linked at all.
Within such a neighbourhood every text asks an inverted index for the texts
that share enough of its shingles: the rare shingles' lists are merged, and the
texts found there are looked up in the common shingles' lists by binary search.
Links that only repeat a known connection are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.graph import components
from trendline.llm.shingles import band_keys, shingle_sets
from trendline.llm.text import text_or_empty
from trendline.sources.tables import cut_lineage, table_path

PERCENT = 80
#: A pair with similarity 0.8 shares none of 72 bands of 5 with a probability of 4e-13.
BANDS, ROWS = 72, 5
#: Larger neighbourhoods are cut into blocks, and every two blocks are compared in a task of their own.
TASK_CHARS = 16_000_000
#: Ids to look for are marked in so many bits, which every task gets.
MARKS = 1 << 24
SLICE = 500


def similar(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    return 100 * shared >= PERCENT * (a + b - shared)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two sorted arrays, by binary search of the shorter in the longer."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


class Index:
    """Inverted lists over some of the ``sets``."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.sets, self.members = sets, members
        sizes = np.array([len(sets[m]) for m in members])
        values, owners = np.concatenate([sets[m] for m in members]), np.repeat(members, sizes)
        order = np.argsort(values, kind="stable")
        values, self.owners = values[order], owners[order]
        self.begin = np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1))
        self.values, self.end = values[self.begin], np.append(self.begin[1:], len(values))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Members linked to ``query``: those with the required number of common shingles."""
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        found = self.values[at] == query
        lengths = np.where(found, self.end[at] - self.begin[at], 0)
        order = np.argsort(lengths, kind="stable")
        needed = -(-PERCENT * len(query) // 100)
        # Whoever shares ``needed`` shingles is on one of the short lists, even if it is on all long ones.
        short, long = order[:len(query) - needed + 1], order[len(query) - needed + 1:]
        short = short[lengths[short] > 0]
        if not len(short):
            return self.members[:0]
        merged = np.concatenate([self.owners[self.begin[k]:self.end[k]] for k in at[short]])
        candidates, counts = np.unique(merged, return_counts=True)
        probes = np.sort(query[long])
        out = [c for c, n in zip(candidates, counts, strict=True)
               if PERCENT * max(len(query), len(self.sets[c])) <= 100 * min(len(query), len(self.sets[c]))
               and similar(n + (_shared(probes, self.sets[c]) if len(probes) else 0), len(query), len(self.sets[c]))]
        return np.array(out, dtype=np.int64)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same groups as all links between ``sets``."""
    if len(sets) == 2:
        return [(0, 1)] if similar(_shared(*sets), len(sets[0]), len(sets[1])) else []
    left = np.ones(len(sets), bool)
    index, remaining, links = None, len(sets), []
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed] = False
        remaining -= 1
        waiting = [seed]
        while waiting and remaining:
            if index is None or remaining < len(index.members) // 2:
                index = Index(sets, np.flatnonzero(left))
            text = waiting.pop()
            for other in index.linked(sets[text]):
                if left[other]:
                    left[other] = False
                    remaining -= 1
                    links.append((text, int(other)))
                    waiting.append(int(other))
    return links


def _describe(bands: int, rows: int):
    def describe(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                sizes, keys, digests = [], [], []
                for hashes in shingle_sets(part.column(1).to_pylist()):
                    sizes.append(len(hashes))
                    keys.append(band_keys(hashes, bands, rows).view(np.int64) if len(hashes) else None)
                    digests.append(np.array([np.add.reduce(hashes), np.bitwise_xor.reduce(
                        hashes * np.uint64(0x9FB21C651E98DF25) ^ (hashes >> np.uint64(29)))], np.uint64).tobytes()
                        if len(hashes) else None)
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                       pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "keys"])
    return describe


def _link(batches: Iterator) -> Iterator:
    """Links within each neighbourhood; rows arrive sorted by neighbourhood."""
    import pyarrow as pa

    place, ids, texts = None, [], []

    def solved() -> pa.RecordBatch:
        links = spanning_links(list(shingle_sets(texts))) if len(ids) > 1 else []
        return pa.record_batch([pa.array([ids[a] for a, _ in links], pa.int64()),
                                pa.array([ids[b] for _, b in links], pa.int64())], ["a", "b"])

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            for row_place, row_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if row_place != place:
                    yield solved()
                    place, ids, texts = row_place, [], []
                ids.append(row_id)
                texts.append(text)
    yield solved()


def mostly_among(items: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``items`` whose ``id`` is in ``ids``, and a few others.

    A join with ``ids`` afterwards is exact and need not shuffle the texts that
    nobody asks for. What each task gets is bounded, however many ids there are;
    more ids only let more other rows through.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.floor(mark / 64), (mark % 64).cast("int")
    marks = ids.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return items.join(F.broadcast(marks), word == F.col("_word")).filter(F.getbit("_bits", bit) == 1).select(*items.columns)


def near_duplicates(items: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` for the texts of ``items`` (``id`` long, ``text``).

    ``component`` is the smallest id of the group, the text's own id included.
    NULL texts and texts without words are linked with nothing. Rows that share
    an id count as one text and come back once.
    """
    items = items.select("id", text_or_empty().alias("text"))
    described = cut_lineage(items.mapInArrow(
        _describe(bands, rows), "id long, n_shingles long, digest binary, keys array<long>"))
    facts = described.select("id", "n_shingles", "digest")
    first = described.filter(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"))
    same = facts.join(first, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    same = cut_lineage(same.filter(F.col("a") != F.col("b")))
    keyed = described.join(same.select(F.col("a").alias("id")), "id", "left_anti").select("id", F.explode("keys").alias("key"))
    least = F.min("id").over(Window.partitionBy("key"))
    near = components(keyed.select(F.col("id").alias("a"), least.alias("b")))
    texts = cut_lineage(mostly_among(items, near).join(near, "id").dropDuplicates(["id"]))
    # Few neighbourhoods need several blocks, so the texts stay where they are until they are placed.
    large = (texts.groupBy("component").agg(F.ceil(F.sum(F.length("text")) / TASK_CHARS).alias("_blocks"))
             .filter(F.col("_blocks") > 1))
    blocks = F.coalesce("_blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("id"), blocks)
    placed = texts.join(F.broadcast(large), "component", "left").select("id", "text", "component", own.alias("_own"), F.explode(
        F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_other"))
    place = F.concat_ws(":", "component", F.least("_own", "_other"), F.greatest("_own", "_other"))
    links = (placed.select(place.alias("place"), "id", "text").repartition("place").sortWithinPartitions("place")
             .mapInArrow(_link, "a long, b long"))
    groups = components(cut_lineage(links).union(same))
    return facts.drop("digest").dropDuplicates(["id"]).join(groups, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs.select(F.col("doc_id").alias("id"), "text")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
