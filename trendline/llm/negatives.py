"""Hard negatives: for each anchor, rows of other labels that score almost as high as its positives.

Scores come from blocks of anchors multiplied with blocks of rows. Every block
hands on only rows that could still be in the result: first the best rows with
the anchor's label, then, once an anchor's positives are known, the best rows
of other labels in each positive's window of scores. A shuffle sorts what is
left by anchor and descending score. One pass over it opens a window at each
positive and gives out its negatives, so no anchor's rows are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.sources.tables import cut_lineage

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOW, HIGH = 30, 90
#: Vector components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
BLOCK = 4096
BLOCKS = "ids binary, labels binary, width int, vectors binary, positives array<array<long>>"


def _blocks(batches: Iterator) -> Iterator:
    """Up to ``BLOCK`` rows as one row of packed arrays, in order of their ids."""
    import pyarrow as pa

    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK).sort_by("id")
            vectors = part.column(2)
            lengths = np.diff(vectors.offsets.to_numpy()) if len(part) else np.zeros(0, int)
            width = int(lengths.max(initial=0))
            table = np.zeros((len(part), width))
            table[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * SCALE)
            yield pa.record_batch([
                pa.array([part.column(0).to_numpy().tobytes()]), pa.array([part.column(1).to_numpy().tobytes()]),
                pa.array([width], pa.int32()), pa.array([table.tobytes()]),
                pa.array([part.column(3).to_pylist()], pa.list_(pa.list_(pa.int64())))],
                ["ids", "labels", "width", "vectors", "positives"])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; where vectors differ in length, the rest counts as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width].T
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return whole(a) @ whole(b)


def _best(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` places in ``among`` (ascending) with the highest scores; the first ones among equals."""
    if len(among) > n:
        least = np.partition(scores[among], len(among) - n)[len(among) - n]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:n]]


def _pairs(positives: int | None, negatives: int, low: int, high: int):
    """Scored pairs of two blocks: the best positives, or the best rows in the window of each known positive."""
    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row].as_py() for column in batch.columns]
                (ids, labels, a, known), (other_ids, other_labels, b, _) = (
                    (np.frombuffer(i, np.int64), np.frombuffer(k, np.int64), np.frombuffer(v).reshape(len(i) // 8, w), p)
                    for i, k, w, v, p in (values[:5], values[5:]))
                anchors, scores, found = [], [], []
                for k, line in enumerate(_scores(a, b)):
                    same = other_labels == labels[k]
                    if positives:
                        chosen = _best(line, np.flatnonzero(same & (other_ids != ids[k])), positives)
                    else:
                        windows = [_best(line, np.flatnonzero(~same & (100 * line >= low * p) & (100 * line <= high * p)), negatives)
                                   for p in set(known[k])]
                        chosen = np.unique(np.concatenate(windows))
                    anchors += [ids[k]] * len(chosen)
                    scores += line[chosen].tolist()
                    found += other_ids[chosen].tolist()
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (anchors, scores, found)], ["anchor_id", "score", "id"])
    return compare


def _emit(negatives: int, low: int, high: int):
    """One pass over pairs sorted by anchor, descending score, positives first, and id."""
    def emit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        anchor, windows = None, []
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                if key["anchor_id"] != anchor:
                    anchor, windows = key["anchor_id"], []
                score = -key["below"]
                if not key["negative"]:
                    windows.append([key["id"], score, 0])
                    continue
                for window in windows:
                    positive_id, positive, given = window
                    if given < negatives and low * positive <= 100 * score <= high * positive:
                        window[2] += 1
                        rows.append((anchor, positive_id, given + 1, key["id"], positive, score))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
    return emit


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of other labels in the positive's window.

    A score is the inner product of two vectors in whole numbers, components
    times ``SCALE`` rounded down; ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a NULL id or label, or with a vector that is NULL or has a NULL or
    non-finite component, take no part. Of rows that share an id, the one with
    the smallest label and vector counts. An anchor without positives, or a
    positive without negatives in its window, gives no rows. Scores must fit in
    64 bits.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN counts as larger than infinity

    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    vectors = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    vectors = cut_lineage(vectors.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    anchors = vectors.filter("anchor").select("id", "label", "vector")
    unknown = F.lit(None).cast("array<long>").alias("positives")
    others = cut_lineage(vectors.select("id", "label", "vector", unknown).mapInArrow(_blocks, BLOCKS))
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in others.columns))

    def scored(anchors: DataFrame, wanted: int | None) -> DataFrame:
        # The anchors are the queries; every block of them meets every block of rows.
        queries = anchors.mapInArrow(_blocks, BLOCKS)
        return queries.crossJoin(others).mapInArrow(
            _pairs(wanted, negatives, low, high), "anchor_id long, score long, id long")

    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    found = cut_lineage(scored(anchors.select("*", unknown), positives).withColumn("_place", best)
                        .filter(F.col("_place") <= positives).drop("_place"))
    known = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    pairs = found.withColumn("negative", F.lit(False)).union(
        scored(anchors.join(known, "id").select("id", "label", "vector", "positives"), None).withColumn("negative", F.lit(True)))
    key = F.struct("anchor_id", (-F.col("score")).alias("below"), "negative", "id").alias("key")
    return pairs.select(key).repartition("key.anchor_id").sortWithinPartitions("key").mapInArrow(
        _emit(negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long,"
                                     " positive_score long, negative_score long")
