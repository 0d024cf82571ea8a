"""Removal of paragraphs and passages that repeat anywhere in a corpus.

Paragraphs are the lines of a text with at least 20 words. Min-hash bands bring
similar paragraphs together, their exact Jaccard similarity decides, and each
connected group keeps only its first paragraph, by document and position.

Passages are runs of at least 50 words, wherever lines begin and end. Each run
of 50 words is marked by the 20-word piece in it that has the smallest hash, so
equal runs have equal marks. Neighbouring runs mostly share their mark and form
a stretch, and a stretch that an earlier document has too repeats as a whole.
Only where stretches with one mark differ are their runs compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.overlap import PERCENT, near_duplicates
from trendline.llm.shingles import batched, distinct, mix, word_hashes
from trendline.llm.text import text_or_empty
from trendline.sources.tables import cut_lineage, table_path

MIN_WORDS = 20
RECALL = 0.9999
ROWS = 3
PASSAGE_WORDS = 50
PIECE_WORDS = 20


def tuned_bands(recall: float = RECALL, rows: int = ROWS, similarity: float = PERCENT / 100) -> int:
    """The fewest bands that bring a pair of the given similarity together with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity ** rows))


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                        recall: float = RECALL) -> DataFrame:
    """``doc_id`` and ``line`` of every paragraph to remove.

    Equal rows count as one document; NULL and short texts have no paragraphs.
    """
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_or_empty(text), "\n")).alias("line", "text"))
    lines = lines.filter(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words)
    place = F.struct("doc_id", "line")
    unique = cut_lineage(lines.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
                         .select(F.monotonically_increasing_id().alias("id"), "text", F.md5("text").alias("key"), "n"))
    groups = near_duplicates(unique, tuned_bands(recall), ROWS).select("id", "component")
    known = unique.select("id", "key", "n").join(groups, "id")
    repeated = known.groupBy("component").agg(F.sum("n").alias("_n")).filter(F.col("_n") > 1)
    repeated = known.join(repeated, "component").select("key", "component")
    held = cut_lineage(lines.select("doc_id", "line", F.md5("text").alias("key")).join(repeated, "key")
                       .select("doc_id", "line", "component"))
    first = held.groupBy("component").agg(F.min(place).alias("_first"))
    return held.join(first, "component").filter(place != F.col("_first")).select("doc_id", "line").distinct()


def _joined(hashes: np.ndarray, length: int, have: int = 1) -> np.ndarray:
    """One hash for the ``length`` words at every position that has so many, from those of ``have`` words."""
    while have < length:
        step = min(have, length - have)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        have += step
    return hashes


class Passages:
    """The runs of 50 words in a text, and the stretches of runs with one mark."""

    def __init__(self, data: bytes):
        self.starts, words = word_hashes(np.frombuffer(data, np.uint8))
        self.runs = self.marks = self.stretches = words[:0]
        self.stretch_of = np.zeros(0, np.int64)
        if len(words) < PASSAGE_WORDS:
            return
        short = _joined(words, 16)
        self.runs = _joined(short, PASSAGE_WORDS, 16)
        least, have, pieces = _joined(short, PIECE_WORDS, 16), 1, PASSAGE_WORDS - PIECE_WORDS + 1
        while have < pieces:
            step = min(have, pieces - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        new = np.concatenate(([True], least[1:] != least[:-1]))
        first = np.flatnonzero(new)
        self.marks, self.stretch_of = least[first], np.cumsum(new) - 1
        sizes = np.diff(np.append(first, len(least))).astype(np.uint64)
        self.stretches = mix(np.add.reduceat(mix(self.runs), first) + sizes)

    def repeated_words(self, seen: np.ndarray) -> np.ndarray:
        """Which words lie in a run that is ``seen`` or that stands further up in the text, without overlap."""
        repeats = np.zeros(len(self.runs), bool)
        if len(distinct(self.runs)) < len(self.runs):
            _, first, which = np.unique(self.runs, return_index=True, return_inverse=True)
            repeats = np.arange(len(self.runs)) - first[which] >= PASSAGE_WORDS
        if len(seen):
            repeats |= np.isin(self.runs, seen) | np.isin(self.stretches, seen)[self.stretch_of]
        at = np.flatnonzero(repeats)
        edges = np.zeros(len(self.starts) + 1, np.int64)
        edges[at] += 1
        edges[at + PASSAGE_WORDS] -= 1
        return np.cumsum(edges)[:-1] > 0


def _stretches(batches: Iterator) -> Iterator:
    def rows() -> Iterator:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = Passages(text.as_py().encode())
                yield doc_id, found.marks, found.stretches

    return batched(rows(), ["doc_id", "mark", "stretch"])


def _runs(batches: Iterator) -> Iterator:
    def rows() -> Iterator:
        for batch in batches:
            for doc_id, text, chosen in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                found = Passages(text.as_py().encode())
                wanted = np.isin(found.stretches, chosen.values.to_numpy().view(np.uint64))
                yield doc_id, np.unique(found.runs[wanted[found.stretch_of]])

    return batched(rows(), ["doc_id", "hash"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``hash`` of the runs and stretches that a document with a smaller id has too.

    Equal rows count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text).alias("text")).filter(
        F.col("doc_id").isNotNull())
    found = cut_lineage(texts.mapInArrow(_stretches, "doc_id long, mark long, stretch long"))
    first, last = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    several = F.col("first") < F.col("last")
    shared = (found.groupBy("mark").agg(first, last, (F.min("stretch") < F.max("stretch")).alias("differ"))
              .filter(several).select("mark", "differ"))
    held = cut_lineage(found.join(shared, "mark").select("doc_id", "stretch", "differ"))
    holders = cut_lineage(held.groupBy("stretch").agg(first, last, F.max("differ").alias("differ")))
    copies = (held.join(holders.filter(several).select("stretch", "first"), "stretch")
              .filter(F.col("doc_id") > F.col("first")).select("doc_id", F.col("stretch").alias("hash")))
    # Later holders of a stretch lose all of it, so only its first holder's runs are compared.
    chosen = holders.filter("differ").groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("stretch").alias("chosen"))
    runs = cut_lineage(texts.join(chosen.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "chosen").mapInArrow(
        _runs, "doc_id long, hash long"))
    earlier = runs.groupBy("hash").agg(first, last).filter(several).select("hash", "first")
    return copies.union(runs.join(earlier, "hash").filter(F.col("doc_id") > F.col("first")).select("doc_id", "hash"))


def shortened(text: str, lines: np.ndarray, seen: np.ndarray) -> tuple[str, int, int]:
    """``text`` without the given lines and the words of repeated passages, its lines before, and how many lost words.

    A line that loses all its words goes as a whole.
    """
    data = text.encode()
    found, all_lines = Passages(data), data.split(b"\n")
    gone = found.repeated_words(seen)
    drop, cut = set(lines.tolist()), {}
    if gone.any():
        begins = np.cumsum([0] + [len(line) + 1 for line in all_lines])
        line_of = np.searchsorted(begins, found.starts, side="right") - 1
        for line in np.unique(line_of[gone]).tolist():
            low, high = np.searchsorted(line_of, [line, line + 1])
            if gone[low:high].all():
                drop.add(line)
            elif line not in drop:
                ends = np.append(found.starts[low + 1:high], begins[line + 1] - 1)
                words = [data[a:b] for a, b, g in zip(found.starts[low:high], ends, gone[low:high], strict=True) if not g]
                cut[line] = data[begins[line]:found.starts[low]] + b"".join(words).rstrip()
    kept = b"\n".join(cut.get(k, line) for k, line in enumerate(all_lines) if k not in drop)
    return kept.decode(), len(all_lines), len(drop) + len(cut)


def _shorten(batches: Iterator) -> Iterator:
    import pyarrow as pa

    def values(found: pa.Scalar, kind: type) -> np.ndarray:
        return found.values.to_numpy().view(kind) if found.is_valid else np.zeros(0, kind)

    for batch in batches:
        rows = [shortened(text.as_py(), values(lines, np.int32), values(seen, np.uint64))
                for text, lines, seen in zip(*batch.columns[1:], strict=True)]
        kept, n_lines, n_removed = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.record_batch(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array([sha256(k.encode()).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_removed", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without repeated paragraphs and passages.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` (lines that lost words or went
    as a whole), ``kept_sha256`` and ``kept``, the remaining text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = cut_lineage(repeated_paragraphs(docs)).select("doc_id", "line", F.lit(None).cast("long").alias("hash"))
    passages = cut_lineage(repeated_passages(docs)).select("doc_id", F.lit(None).cast("int").alias("line"), "hash")
    gone = lines.union(passages).groupBy("doc_id").agg(F.collect_set("line").alias("lines"), F.collect_set("hash").alias("seen"))
    # What goes grows with the corpus, so it is never broadcast, and the texts are not sorted.
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", text_or_empty().alias("text"), "lines", "seen").mapInArrow(
        _shorten, "doc_id long, n_lines long, n_removed long, kept_sha256 string, kept string")


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, how many of them lost repeated text, and a digest of the rest."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
