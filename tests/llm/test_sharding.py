"""Balance, gapless slots and uncut groups."""

from collections import Counter, defaultdict

import pytest

from trendline.llm.sharding import assign_shards

SCHEMA = "doc_id long, group string, shard string"


def check(rows, got, shards):
    assert Counter((r.doc_id, r.group) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("large", [0, 200])
def test_balanced_and_together(spark, large):
    rows = [(i, f"g{i % 60}" if i < 240 else f"only{i}", "x") for i in range(600)]
    rows += [(1000 + i, "large", "x") for i in range(large)] + [(7, None, "x"), (7, None, "x")]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    check(rows, got, 8)
    held = defaultdict(set)
    for r in got:
        held[r.group].add(r.shard)
    cut = [g for g, s in held.items() if g and g.startswith("g") and len(s) > 1]
    assert len(cut) <= (0 if not large else 12)
    assert len(held.get("large", ())) <= 8


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, None, "x")], SCHEMA)
    check([(1, "a"), (2, "a"), (3, None)], assign_shards(docs, shards=5).collect(), 5)
    assert assign_shards(docs.limit(0), shards=5).count() == 0


def test_groups_that_fit_stay_whole_beside_a_large_one(spark):
    """The column that groups the rows has another name than ``group``, which is the user's own."""
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'mine' AS group", "if(id < 4000, -1, id div 10) AS link")
    got = assign_shards(docs, group="link").collect()
    assert {r.group for r in got} == {"mine"}
    check([(i, "mine") for i in range(10_000)], got, 24)
    held = defaultdict(set)
    for r in got:
        held[r.link].add(r.shard)
    assert sum(len(s) > 1 for s in held.values()) <= 24
