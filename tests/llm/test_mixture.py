"""Budgets against the water level they should reach, and the token totals of the selection."""

from collections import Counter

import pytest

from trendline.llm.mixture import leaf_budgets, mix

SCHEMA = "lang string, source string, available long"


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("en", "a", 10), ("en", "b", 500), ("de", "c", 1000), (None, "d", 30)], SCHEMA)
    got = {r.leaf: r.budget for r in leaf_budgets(leaves, ["lang", "source"], {}, 450 / 1540, 1).collect()}
    # 450 over three languages; the 120 that the unnamed one can't use goes to the other two.
    assert got == {'{"lang":"en","source":"a"}': 10, '{"lang":"en","source":"b"}': 200,
                   '{"lang":"de","source":"c"}': 210, '{"source":"d"}': 30}


def test_excluded_nodes_leave_their_share_to_others(spark):
    leaves = spark.createDataFrame([("en", "a", 500), ("en", "b", 10), ("de", "a", 1000), ("de", "b", 500)], SCHEMA)
    got = {r.leaf: r.budget for r in leaf_budgets(leaves, ["lang", "source"], {"source": {"a": 0}}, 0.25, 1).collect()}
    assert got == {'{"lang":"en","source":"a"}': 0, '{"lang":"en","source":"b"}': 10,
                   '{"lang":"de","source":"a"}': 0, '{"lang":"de","source":"b"}': 492}


@pytest.mark.parametrize("epochs, share", [(1, 0.5), (3, 1.5), (1, 1.0)])
def test_selection_fills_the_budget(spark, epochs, share):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else "de", f"s{i % 2}", "x") for i in range(400)]
    rows += [(900, None, "en", "s0", "x"), (901, " ", None, None, "x"), (5, "w w", "fr", "s9", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")
    got = mix(docs, share=share, max_epochs=epochs).collect()
    total = sum(len((r[1] or "").split()) for r in rows)
    assert share * total - 6 * 5 <= sum(r.n_tokens for r in got) <= share * total
    seen = Counter((r.doc_id, r.lang, r.epoch) for r in got)
    assert max(seen.values()) == 1 and {r.epoch for r in got} <= set(range(epochs))
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix(docs, share=share, max_epochs=epochs).collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mix(docs).count() == 0
