"""Removal of byte strings that already occur in an earlier document.

Every 50-byte string is marked by the 24-byte piece in it that has the smallest
hash. Equal strings have equal marks, and neighbours mostly share theirs and form
a stretch. Most marks occur in one document only, and so do their strings. A
stretch that an earlier document has too repeats as a whole. Only where stretches
with one mark differ are their strings compared one by one, each stretch in the
first document that has it.

The index of these strings is a family of levels, as in a log-structured store.
Documents arrive in batches of ascending id. A batch's suffixes, each cut after
50 bytes and hashed, are sorted together with those of every level to find
strings seen before; the new ones become the newest level. Before the next
batch, two levels of equal size merge into one of double size, so there are never
more levels than the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.shingles import batched, mix
from trendline.llm.text import text_or_empty
from trendline.sources.tables import cut_lineage, table_path

LENGTH = 50
MARK = 24
BATCHES = 4


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring pieces for every position; the longer array is cut at its end."""
    x = left[:len(right)] * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += right
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def among(hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are ``chosen``, of which there are few."""
    if not len(chosen):
        return np.zeros(len(hashes), bool)
    chosen = np.sort(chosen)
    return chosen[np.minimum(chosen.searchsorted(hashes), len(chosen) - 1)] == hashes


class Strings:
    """The 50-byte strings of a text as 64-bit hashes, and the stretches of strings with one mark."""

    def __init__(self, data: bytes):
        self.hashes = self.marks = self.stretches = np.zeros(0, np.uint64)
        self.stretch_of = np.zeros(0, np.int64)
        if len(data) < LENGTH:
            return
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
        sixteen = _joined(eight, eight[8:])
        half = _joined(sixteen, sixteen[16:])
        self.hashes = _joined(half, half[LENGTH - 32:])
        least, have, pieces = _joined(sixteen, eight[MARK - 8:]), 1, LENGTH - MARK + 1
        while have < pieces:
            step = min(have, pieces - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        new = np.concatenate(([True], least[1:] != least[:-1]))
        first = np.flatnonzero(new)
        self.marks, self.stretch_of = least[first], np.cumsum(new) - 1
        sizes = np.diff(np.append(first, len(least))).astype(np.uint64)
        self.stretches = mix(np.add.reduceat(self.hashes, first) + sizes)

    def of(self, chosen: np.ndarray) -> np.ndarray:
        """Which strings lie in stretches that are ``chosen`` by themselves or by their marks."""
        return (among(self.stretches, chosen) | among(self.marks, chosen))[self.stretch_of]


def _texts(batches: Iterator) -> Iterator:
    """Document, strings and chosen hashes of every row."""
    for batch in batches:
        chosen = batch.column(2) if batch.num_columns > 2 else [None] * batch.num_rows
        for doc_id, text, some in zip(batch.column(0).to_pylist(), batch.column(1), chosen, strict=True):
            yield doc_id, Strings(text.as_py().encode()), some


def _marks(batches: Iterator) -> Iterator:
    return batched(((doc_id, np.unique(found.marks)) for doc_id, found, _ in _texts(batches)), ["doc_id", "mark"])


def _stretches(batches: Iterator) -> Iterator:
    def rows() -> Iterator:
        for doc_id, found, _ in _texts(batches):
            stretches, first = np.unique(found.stretches, return_index=True)
            yield doc_id, found.marks[first], stretches

    return batched(rows(), ["doc_id", "mark", "stretch"])


def _suffixes(batches: Iterator) -> Iterator:
    return batched(((doc_id, np.unique(found.hashes[found.of(chosen.values.to_numpy().view(np.uint64))]))
                    for doc_id, found, chosen in _texts(batches)), ["doc_id", "hash"])


def shared_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stretch`` where another document has the mark too.

    ``repeats`` tells that an earlier document has the whole stretch. Other rows
    are stretches whose strings must be compared with those of the same mark.
    """
    found = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", text_or_empty().alias("text")).mapInArrow(
        _stretches, "doc_id long, mark long, stretch long")
    equal, marked = Window.partitionBy("mark", "stretch"), Window.partitionBy("mark")
    # One shuffle by mark serves both windows.
    return (found.repartition("mark").withColumn("_first", F.min("doc_id").over(equal))
            .withColumn("_differ", F.min("stretch").over(marked) < F.max("stretch").over(marked))
            .withColumn("_several", F.min("doc_id").over(marked) < F.max("doc_id").over(marked))
            .withColumn("repeats", F.col("doc_id") > F.col("_first"))
            .filter(F.col("_several") & (F.col("repeats") | F.col("_differ"))).select("doc_id", "stretch", "repeats"))


class SuffixIndex:
    """Levels of sorted suffix hashes; :meth:`add` looks a batch up and takes it in."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.newest: list[DataFrame] = []
        self.held: list[tuple[DataFrame, DataFrame]] = []

    def _merge(self) -> None:
        """Make levels of what came last; nothing is merged before another batch needs it."""
        for newest in self.newest:
            rank = 0
            while self.levels and self.levels[-1][0] == rank:
                newest = cut_lineage(self.levels.pop()[1].union(newest).distinct())
                rank += 1
            self.levels.append((rank, newest))
        self.newest = []

    def _chosen(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``chosen`` marks, after the strings of older documents that now share a mark were indexed."""
        docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        found = cut_lineage(docs.mapInArrow(_marks, "doc_id long, mark long"))
        first, last = F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")
        shared = found.groupBy("mark").agg(first, last).filter(F.col("_first") < F.col("_last")).select("mark")
        if self.held:
            texts, marks = (reduce(DataFrame.union, tables) for tables in zip(*self.held, strict=True))
            again = cut_lineage(marks.join(found, "mark", "left_semi").groupBy("mark").agg(first, last))
            # A mark that several older documents have was indexed when the second of them came.
            late = again.filter(F.col("_first") == F.col("_last")).groupBy(F.col("_first").alias("doc_id")).agg(
                F.collect_set("mark").alias("chosen"))
            self.newest.append(cut_lineage(texts.join(late, "doc_id").select("doc_id", "text", "chosen").mapInArrow(
                _suffixes, "doc_id long, hash long").select("hash").distinct()))
            shared = shared.union(again.select("mark")).distinct()
        self.held.append((docs, found))
        return docs.join(found.join(shared, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("chosen")), "doc_id")

    def add(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``hash`` of the strings in ``docs`` that an earlier document holds.

        All ids (``doc_id``) must be larger than those added before. Equal
        rows count as one document. The index reads ``docs`` again when later
        batches come. If all documents are known beforehand, every batch can
        bring the stretches to compare as ``chosen``, from
        :func:`shared_stretches`, instead.
        """
        if "chosen" not in docs.columns:
            docs = self._chosen(docs)
        self._merge()
        rows = docs.select("doc_id", text_or_empty().alias("text"), "chosen").mapInArrow(_suffixes, "doc_id long, hash long")
        for _, level in self.levels:
            rows = rows.union(level.select(F.lit(None).cast("long"), "hash"))
        same = Window.partitionBy("hash")
        known = F.count_if(F.col("doc_id").isNull()).over(same) > 0
        found = cut_lineage(rows.withColumn("seen", known | (F.col("doc_id") > F.min("doc_id").over(same)))
                            .filter(F.col("doc_id").isNotNull()))
        self.newest.append(found.filter(~F.col("seen")).select("hash"))
        return found.filter("seen").select("doc_id", "hash")


def covered(data: bytes, seen: list[int] | np.ndarray | None) -> np.ndarray:
    """Which bytes lie in a string of 50 bytes whose hash, or that of its stretch, is in ``seen``."""
    edges = np.zeros(len(data) + 1, np.int64)
    if seen is not None and len(seen):
        found, seen = Strings(data), np.asarray(seen, np.int64).view(np.uint64)
        starts = np.flatnonzero(among(found.hashes, seen) | found.of(seen))
        edges[starts] += 1
        edges[starts + LENGTH] -= 1
    return np.cumsum(edges)[:-1] > 0


def _cut(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        rows = []
        for text, seen in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_py().encode()
            gone = covered(data, seen.values.to_numpy() if seen.is_valid else None)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1))
            rows.append((len(data), int(gone.sum()), spans, sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes that repeat a string of an earlier document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept``, the remaining bytes. NULL texts are empty.
    Ids must be unique or their rows equal.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    steps = [k / batches for k in range(1, batches)]
    limits = sorted(set(docs.agg(F.percentile_approx("doc_id", steps)).first()[0] or [])) if steps else []
    shared = cut_lineage(shared_stretches(docs))
    index, seen = SuffixIndex(), shared.filter("repeats").select("doc_id", F.col("stretch").alias("hash"))
    chosen = shared.filter(~F.col("repeats")).groupBy("doc_id").agg(F.collect_set("stretch").alias("chosen"))
    for low, high in zip([None, *limits], [*limits, None], strict=True):
        within = F.lit(True)
        if low is not None:
            within &= F.col("doc_id") > low
        if high is not None:
            within &= F.col("doc_id") <= high
        seen = seen.union(index.add(docs.filter(within).join(chosen.filter(within).hint("shuffle_hash"), "doc_id")))
    by_doc = seen.groupBy("doc_id").agg(F.collect_set("hash").alias("seen"))
    return docs.join(by_doc.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "seen").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the bytes and spans that repeat an earlier document, and a digest of the rest."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
