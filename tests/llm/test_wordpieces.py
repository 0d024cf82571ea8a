"""Token ids and decoded texts against the tokenizer itself."""

import os
from hashlib import sha256

import pytest

from trendline.llm import wordpieces

TEXTS = [None, "", " \t\n ", "a", "It's  fine\n\n b", "!\x0b!\x0c!\x1c!\x85!\xa0!", "é ́a é", "ΣΑΣ İ",
         "<|endoftext|>x <|ENDOFTEXT|> <|startoftext|>", "don't 12 \U0001f600!", "x" * 5000, "one two " * 3000, "\x00", "​"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], wordpieces.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_equals_the_tokenizer(spark, path, tokenizer, monkeypatch):
    rows = [(i % 12, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = wordpieces.decode(wordpieces.encode(docs, path), path).collect()
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got)) == sorted(want)
    assert wordpieces.encode(docs.limit(0), path).count() == 0


def test_decodes_any_ids(spark, path, tokenizer):
    rows = [(1, [5, None, 49406, 10**8, -1, 320]), (2, []), (3, None)]
    got = dict(wordpieces.decode(spark.createDataFrame(rows, "doc_id long, tokens array<int>"), path).select("doc_id", "text").collect())
    assert got == {1: tokenizer.decode([5, 49406, 320], skip_special_tokens=False), 2: "", 3: None}


def test_blocks_cover_every_text():
    import pyarrow as pa

    column = pa.array(["", "x" * wordpieces.BLOCK_BYTES, "y", "", "z" * (wordpieces.BLOCK_BYTES + 1), ""])
    parts = list(wordpieces._in_blocks(column))
    assert [k for part in parts for k in range(part.start, part.stop)] == list(range(6)) and len(parts) > 2


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_stored_documents(spark, data_root, tokenizer, size):
    folder = os.path.join(data_root, size)
    want = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, wordpieces.token_round_trip(spark, folder).collect())) == sorted(want)
