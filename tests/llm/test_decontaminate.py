"""Benchmark hits against a plain search for every window."""

import hashlib
import random
import re

from trendline.llm.decontaminate import benchmark_overlap, contamination, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for run in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
            for i in range(len(doc) - n + 1):
                if tuple(doc[i:i + n]) == run:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
    return len(hit), found


def made_up(seed=3):
    rng = random.Random(seed)
    pool = ["Alpha", "beta", "É1", "été", "x9", "go"]
    items = [(i, " ".join(rng.choice(pool) for _ in range(rng.choice([1, 3, 9, 10, 14, 25])))) for i in range(12)]
    items += [(90, None), (91, "!!"), (92, items[5][1]), (93, "éa. ÉA")]
    docs = [(0, None), (1, ""), (2, "?! \n"), (3, items[5][1]), (4, "Éa éA  ÉA")]
    for i in range(5, 40):
        filler = [rng.choice(["one", "two", "three", "été"]) for _ in range(rng.randrange(30))]
        part = items[rng.randrange(12)][1].split()
        docs.append((i, ", ".join(filler + part[rng.randrange(2):] + filler[:5]).upper()))
    return docs, items


def test_hits_match_a_plain_search(spark):
    docs, items = made_up()
    docs += [(None, items[3][1]), (7, items[7][1]), (7, "no hit")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS)
    got = contamination(frame, spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_hit, set(r.hit_items)) == expected(r.text, items)
        assert r.n_words == len(words(r.text))


def test_drop_or_cut(spark):
    passage = "The Quick brown fox, jumps over the lazy dog again today"
    docs = [(1, f"Before it. {passage}! After (it).", "a"), (2, "clean text", "b"), (3, None, "c"), (3, None, "c")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, passage)], ITEMS)
    assert sorted(r.doc_id for r in decontaminate(docs, items).collect()) == [2, 3, 3]
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, cut_words=True).collect()}
    assert cut == {1: "Before it. After (it).", 2: "clean text", 3: None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x")], DOCS), spark.createDataFrame([(7, "a b")], ITEMS)
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).first().n_hit == 0
    assert decontaminate(docs, items.limit(0)).count() == 1


def test_overlap_of_the_stored_documents(spark, odd_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in benchmark_overlap(spark, odd_dir).collect():
        if r.contaminated or r.doc_id % 20 == 0:
            n_hit, found = expected(texts[r.doc_id], items)
            digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
            assert (r.n_hit, r.n_items, r.items_sha256) == (n_hit, len(found), digest)


def test_columns_with_added_names_stay(spark):
    shared = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, "clean", "mine"), (2, f"x {shared}", "mine"), (3, None, None)], "doc_id long, text string, n_words string")
    items = spark.createDataFrame([("q", shared)], "item_id string, text string")
    assert sorted(map(tuple, decontaminate(docs, items).collect())) == [(1, "clean", "mine"), (3, None, None)]
    cut = decontaminate(docs, items, cut_words=True)
    assert cut.columns == docs.columns and {r.n_words for r in cut.collect()} == {"mine", None}
