"""Balanced sharding that keeps linked documents together.

Shards hold the same number of documents, at most one apart. Documents of one
group (here: equal texts) start spread out and move to the shard where most of
their group already is. Crowded shards pass whole groups on, round by round, to
shards with room. Documents without links then fill the shards exactly. A group
larger than a shard gets as many shards as it needs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.text import text_or_empty
from trendline.sources.tables import cut_lineage, table_path


def numbered(df: DataFrame, part: str, group: str, id_col: str, name: str) -> DataFrame:
    """Add a gapless number from 0 within ``part``, with rows of a ``group`` close together.

    Rows are counted in blocks first, so a number needs a sort of one block
    only; a large group is spread over 16 of them.
    """
    df = df.withColumn("_block", F.pmod(F.xxhash64(group), F.lit(256)) * 16 + F.pmod(F.xxhash64(id_col), F.lit(16)))
    counts = df.groupBy(part, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(part).orderBy("_block")) - F.col("_n")
    blocks = counts.select(part, "_block", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(part, "_block").orderBy(group, id_col)) - 1
    return (df.withColumn("_within", within).join(blocks, [part, "_block"])
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long")).drop("_block", "_within", "_before"))


def _draw(purpose: int) -> Column:
    """A number from 0 to 1 for each unit and purpose, the same in every run."""
    return F.pmod(F.xxhash64("_group", "_piece", F.lit(purpose)), F.lit(1 << 30)) / (1 << 30)


def _by_share(shares: list[int], draw: Column) -> Column:
    """The place in ``shares`` that ``draw`` falls on, each as likely as it is large."""
    ends = F.array(*(F.lit(sum(shares[:k + 1]) / sum(shares)) for k in range(len(shares))))
    return F.size(F.filter(ends, lambda end: end <= draw))


def _settled(units: DataFrame, room: int, shards: int) -> DataFrame:
    """Move whole ``units`` of ``_n`` rows out of shards with more than ``room`` rows, for as long as that helps.

    Units of more than an eighth of a shard are at most eight a shard. They are
    placed first, the largest into the emptiest shard. In each round, the
    others leave a crowded shard with the probability that brings it down to
    its room, for a shard drawn by free room.
    """
    heavy = F.col("_n") > max(room // 8, 1)
    load, places = [0] * shards, []
    for unit in sorted(units.filter(heavy).select("_group", "_piece", "_n").collect(),
                       key=lambda u: (-u["_n"], u["_group"], u["_piece"])):
        to = load.index(min(load))
        load[to] += unit["_n"]
        places.append((unit["_group"], unit["_piece"], to))
    kind = units.schema["_group"].dataType.simpleString()
    placed = units.sparkSession.createDataFrame(places, f"_group {kind}, _piece int, shard int")
    light, best = units.filter(~heavy).select("_group", "_piece", "_n", "shard"), None
    for turn in count():
        rows = {r["shard"]: r["n"] for r in light.groupBy("shard").agg(F.sum("_n").alias("n")).collect()}
        held = [load[s] + rows.get(s, 0) for s in range(shards)]
        over, free = [max(h - room, 0) for h in held], [max(room - h, 0) for h in held]
        if best is not None and sum(over) >= best[0]:
            light = best[1]
            break
        if not sum(over) or not sum(free):
            break
        best = sum(over), light
        leaving = F.array(*(F.lit(min(over[s] / max(rows.get(s, 0), 1), 1.0)) for s in range(shards)))
        light = cut_lineage(light.withColumn("shard", F.when(
            _draw(2 * turn) < F.get(leaving, F.col("shard")), _by_share(free, _draw(2 * turn + 1))).otherwise(F.col("shard"))))
    return placed.union(light.select("_group", "_piece", "shard"))


def gather(linked: DataFrame, room: int, shards: int) -> DataFrame:
    """Label propagation: add ``shard`` to rows with ``_id``, ``_group`` and ``_size``, the size of their group.

    Every row starts in a shard of its own and moves to the one where most of
    its group is, as far as ``room``, the rows that a shard may hold, allows. A
    group larger than that moves in as many pieces as it needs.
    """
    linked = linked.withColumn(
        "_piece", F.pmod(F.xxhash64("_id", F.lit(3)), F.ceil(F.col("_size") / max(room, 1))).cast("int"))
    votes = linked.groupBy("_group", "_piece", F.pmod(F.xxhash64("_id"), F.lit(shards)).cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("_votes"))
    favourite = F.max_by("shard", F.struct("_votes", F.xxhash64("_group", "shard")))
    units = cut_lineage(votes.groupBy("_group", "_piece").agg(F.sum("_votes").alias("_n"), favourite.alias("shard")))
    return linked.join(_settled(units, room, shards), ["_group", "_piece"]).drop("_piece")


def assign_shards(items: DataFrame, shards: int = 24, id_col: str = "doc_id", group: str = "group") -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number within the shard, to ``items``.

    Rows with a NULL ``group`` have no links. Repeated rows get slots of their
    own. An empty table stays empty. Existing columns ``shard`` and ``slot``
    are replaced; all others stay as they are.
    """
    names = [c for c in items.columns if c not in ("shard", "slot")]
    slim = cut_lineage(items.select(F.struct(*names).alias("_row"), F.col(id_col).alias("_id"), F.col(group).alias("_group")))
    sizes = slim.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).filter(
        F.col("_group").isNotNull() & (F.col("_size") > 1))
    marked = cut_lineage(slim.join(sizes, "_group", "left"))
    base, extra = divmod(marked.count(), shards)
    linked = marked.filter(F.col("_size").isNotNull())
    placed = cut_lineage(numbered(gather(linked, base, shards), "shard", "_group", "_id", "slot"))
    size = F.lit(base) + (F.col("shard") < extra).cast("int")
    settled = placed.filter(F.col("slot") < size).select("_row", "shard", "slot")
    rest = placed.filter(F.col("slot") >= size).select("_row", "_id").union(
        marked.filter(F.col("_size").isNull()).select("_row", "_id"))
    rest = numbered(rest.withColumns({"_all": F.lit(0), "_any": F.col("_id")}), "_all", "_any", "_id", "_next")
    taken = settled.groupBy("shard").agg(F.count(F.lit(1)).alias("_taken"))
    free = (items.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(taken, "shard", "left")
            .select("shard", F.coalesce("_taken", F.lit(0)).alias("_taken"), size.alias("_size")))
    ends = F.sum(F.col("_size") - F.col("_taken")).over(Window.orderBy("shard"))  # one row per shard
    free = free.select("shard", "_taken", ends.alias("_end"), (ends - F.col("_size") + F.col("_taken")).alias("_begin"))
    filled = rest.join(F.broadcast(free), (F.col("_next") >= F.col("_begin")) & (F.col("_next") < F.col("_end"))).select(
        "_row", "shard", (F.col("_taken") + F.col("_next") - F.col("_begin")).alias("slot"))
    return settled.union(filled).select("_row.*", "shard", "slot")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with equal texts together where they fit."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    items = docs.select("doc_id", (F.octet_length(text_or_empty()) + 8).cast("long").alias("size"),
                        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"), F.md5("text").alias("group"))
    return assign_shards(items).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
