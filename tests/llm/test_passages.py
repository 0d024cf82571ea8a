"""Removed bytes against a set of all earlier 50-byte strings."""

import random
from hashlib import sha256

import pytest

from trendline.llm.passages import SuffixIndex, covered, deduplicated_passages, shared_stretches, without_repeats


def expected(rows):
    earlier, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(own) if s in earlier for k in range(50)}
        earlier |= set(own)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out[doc_id] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_a_plain_search(spark, batches):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcé ") for _ in range(400))
    rows = [(1, None), (2, ""), (3, "a" * 49), (4, "a" * 50), (5, "a" * 70), (6, "b" + "a" * 49)]
    for i in range(7, 60):
        at, size = rng.randrange(300), rng.choice([20, 40, 50, 51, 90])
        rows.append((i, "".join(rng.choice("xyz") for _ in range(rng.randrange(80))) + passage[at:at + size] + f"{i}"))
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[-2:]], "doc_id long, text string, n_bytes string")
    got = {r[0]: tuple(r)[1:5] for r in without_repeats(docs, batches).collect()}
    assert got == expected(rows)
    assert without_repeats(docs.limit(0), batches).count() == 0


def test_batches_that_arrive_later(spark):
    """Passages that one document had alone are found once a later batch repeats them."""
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdefgh ") for _ in range(120)) for _ in range(4)]
    holders = [[0, 1], [1, 2], [0, 3], [2, 3]]
    rows = [(i, "".join(rng.choice("xyz") for _ in range(90)) + "-".join(passages[k] for k in held))
            for i, held in enumerate(holders)]
    index, got = SuffixIndex(), {}
    for row in rows:
        found = index.add(spark.createDataFrame([row], "doc_id long, text string")).collect()
        got[row[0]] = int(covered(row[1].encode(), [r.hash for r in found]).sum())
    assert got == {i: gone for i, (_, gone, _, _) in expected(rows).items()}
    assert min(list(got.values())[1:]) >= 120


def test_stored_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert {r[0]: tuple(r)[1:] for r in deduplicated_passages(spark, odd_dir).collect()} == expected(rows)


def test_copies_are_not_compared_string_by_string(spark):
    """Only the edges of a shared passage, where its surroundings differ, reach the index of strings."""
    rng = random.Random(8)

    def fresh(size):
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(size))

    copy, passage = fresh(3000), fresh(3000)
    rows = [(i, copy) for i in range(6)] + [(i, fresh(500) + passage + fresh(500)) for i in range(6, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shared = shared_stretches(docs).collect()
    assert {r.doc_id for r in shared if r.repeats} == {1, 2, 3, 4, 5, 7, 8, 9, 10, 11}
    # The passage has over 200 stretches; only a few at each edge differ.
    assert len([r for r in shared if not r.repeats]) < 10 * 6
    assert {r[0]: tuple(r)[1:5] for r in without_repeats(docs).collect()} == expected(rows)
