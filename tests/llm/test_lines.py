"""Dropped lines against a plain count over all documents."""

import hashlib
import random
from collections import defaultdict

from trendline.llm import lines
from trendline.llm.text import WHITE_SPACE

SCHEMA = "doc_id long, text string, n_lines string"


def expected(rows):
    holders = defaultdict(set)

    def key(line):
        line = line.strip(WHITE_SPACE)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line) if len(line) >= 40 else None

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        parts = (text or "").split("\n")
        kept = [p for p in parts if key(p) is None or len(holders[key(p)]) < 5 or doc_id == max(holders[key(p)])]
        out[doc_id] = (len(parts), len(parts) - len(kept), "\n".join(kept))
    return out


def test_copies_leave_all_but_the_last_document(spark):
    rng = random.Random(5)
    shared = [f"{c} shared line é{i} that is long enough to count" for i, c in enumerate("AbCdEfGhIj")]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "x" * 39), (5, "é" * 40)]
    for i in range(6, 400):
        own = [f"line {i} {k} " + "y" * rng.randrange(60) for k in range(rng.randrange(4))]
        held = [rng.choice([" ", "\t\x0b", ""]) + rng.choice([str.upper, str])(shared[0])] * (i % 3)
        own += held + rng.sample(shared[1:], rng.randrange(3)) + ["é" * 40] * (i % 90 == 0)
        rng.shuffle(own)
        rows.append((i, "\n".join(own)))
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(*rows[-1], "x")], SCHEMA).repartition(3)
    got = lines.without_copies(docs, lines.keep_bitmaps(docs)).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == expected(rows)


def test_digest_of_the_stored_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(rows).items()}
    assert {r[0]: tuple(r)[1:] for r in lines.deduplicated_lines(spark, odd_dir).collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert lines.without_copies(docs, lines.keep_bitmaps(docs)).count() == 0
