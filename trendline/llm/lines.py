"""Line deduplication across documents.

Long lines that many documents share (navigation, licence texts, notices) are
kept once. Only hashes of lines are moved: they are range-partitioned by hash
and document and sorted by hash, document and position, so one pass over each
partition sees the holder of a line first and then its copies. The result is a
compressed keep bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.text import WHITE_SPACE, text_or_empty
from trendline.sources.tables import cut_lineage, table_path

MIN_CHARS = 40
MIN_DOCS = 5
BATCH = 50_000


def line_key(line: str) -> bytes | None:
    """Hash of a stripped line in lower case (ASCII letters only), or None if it is short."""
    line = line.strip(WHITE_SPACE)
    return blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest() if len(line) >= MIN_CHARS else None


def _hash_lines(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        ids, numbers, keys = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for number, line in enumerate((text.as_py() or "").split("\n")):
                if (key := line_key(line)) is not None:
                    ids.append(doc_id)
                    numbers.append(number)
                    keys.append(key)
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(numbers, pa.int32())],
                              ["key", "doc_id", "line"])


def _copies(min_docs: int):
    """Scan sorted lines and return those to drop.

    A line at a partition's edge may go on in the next partition. Its rows come
    back with their key, together with one summary row (``line`` = -1) that has
    the number of documents and the largest id seen here.
    """
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        out: list[tuple] = []
        key, docs, holder, last, waiting, first = None, 0, None, None, [], True

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            out.clear()
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                   ["doc_id", "line", "key", "n_docs"])

        def close(edge: bool) -> None:
            if key is not None and edge:
                out.extend((doc_id, line, key, None) for doc_id, line in waiting)
                out.append((holder, -1, key, docs))

        for rows in batches:
            for row_key, doc_id, line in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if row_key != key:
                    close(first)
                    first = key is None
                    key, docs, holder, last, waiting = row_key, 0, doc_id, None, []
                if doc_id != last:
                    docs, last = docs + 1, doc_id
                if first:
                    out.append((doc_id, line, key, None))
                elif doc_id != holder:
                    if docs < min_docs:
                        waiting.append((doc_id, line))
                    else:
                        out.extend((d, n, None, None) for d, n in waiting)
                        waiting = []
                        out.append((doc_id, line, None, None))
                if len(out) >= BATCH:
                    yield batch()
        close(True)
        yield batch()

    return scan


def _pack(lines: list[int]) -> bytes:
    """Keep bitmap up to the byte of the last dropped line: 1 keeps a line; later lines all stay."""
    import numpy as np

    keep = np.ones((max(lines) // 8 + 1) * 8, dtype=bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _apply(text: str | None, bitmap: bytes | None) -> tuple[str, int, int]:
    import numpy as np

    lines = (text or "").split("\n")
    if bitmap is None:
        return text or "", len(lines), 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
    kept = [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """``id_col`` and ``keep`` for every document that loses lines.

    A line of at least 40 characters found in ``min_docs`` documents stays only
    in the one with the largest id. Ids must be unique or their rows equal;
    equal rows count as one document. NULL texts have no long lines.
    """
    hashed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _hash_lines, "key binary, doc_id long, line int")
    # The document is part of the range, so a line that a third of all documents share is split as well.
    ordered = hashed.repartitionByRange("key", F.desc("doc_id")).sortWithinPartitions("key", F.desc("doc_id"), "line")
    found = cut_lineage(ordered.mapInArrow(_copies(min_docs), "doc_id long, line int, key binary, n_docs long"))
    edges = (found.filter(F.col("line") == -1).groupBy("key").agg(F.sum("n_docs").alias("_docs"), F.max("doc_id").alias("_holder"))
             .filter(F.col("_docs") >= min_docs))
    open_lines = found.filter(F.col("key").isNotNull() & (F.col("line") >= 0))
    # At most two edges a partition, so this side is always small.
    dropped = found.filter(F.col("key").isNull()).select("doc_id", "line").union(
        open_lines.join(F.broadcast(edges), "key").filter(F.col("doc_id") != F.col("_holder")).select("doc_id", "line"))
    return bitmaps_of(dropped).withColumnRenamed("doc_id", id_col)


def bitmaps_of(dropped: DataFrame) -> DataFrame:
    """``doc_id`` and its ``keep`` bitmap from the dropped lines (``doc_id``, ``line``)."""
    pack = F.udf(_pack, "binary", useArrow=True)
    return dropped.groupBy("doc_id").agg(F.collect_list("line").alias("_lines")).select("doc_id", pack("_lines").alias("keep"))


def without_copies(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``bitmaps``: ``docs`` with shorter texts, ``n_lines`` (before) and ``n_dropped``."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("text string, n_lines long, n_dropped long")
    def applied(texts, keeps):
        import pandas as pd

        return pd.DataFrame([_apply(t, k) for t, k in zip(texts, keeps, strict=True)], columns=["text", "n_lines", "n_dropped"])

    marks = bitmaps.select(F.col(id_col).alias("_id"), F.col("keep").alias("_keep"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The bitmaps grow with the corpus, so they are never broadcast, and the texts are not sorted.
    joined = docs.join(marks.hint("shuffle_hash"), F.col(id_col) == F.col("_id"), "left").withColumn("_new", applied(text_or_empty(text), "_keep"))
    return joined.select(*[F.col("_new.text").alias(c) if c == text else F.col(c) for c in names], "_new.n_lines", "_new.n_dropped")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the lines it had and lost, and a digest of the text that stays."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return without_copies(docs, keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
