"""Exact round trips through record files, against the tokenizer itself."""

import os
import struct
import zlib

import numpy as np
import pytest

from trendline.llm import records

TEXTS = [None, "", " ", "a", "it 's  fine\n\n b", "a \n \n b ", "tab\t x  y\x1c z", "<|endoftext|> here", "don't 12 é\U0001f600!",
         "x" * 5000, "one two " * 3000, " lead", "a  ", "\n"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER))


def check(got, rows, tokenizer):
    start, want = 0, []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got)) == want


def test_round_trip(spark, tokenizer):
    rows = [(i * 7 % 100, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, offset string")
    check(records.written_records(spark, docs).collect(), rows, tokenizer)
    assert records.written_records(spark, docs.limit(0)).count() == 0


def test_stored_documents(spark, odd_dir, tokenizer):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    check(records.token_records(spark, odd_dir).collect(), rows, tokenizer)


def test_damage_is_noticed(tmp_path):
    data = b"\x01\x00\x02\x00"
    head = struct.pack(records.HEAD, len(data), records.masked(len(data).to_bytes(8, "little")))
    good = head + data + struct.pack(records.SUM, records.masked(data))
    for at in (0, 9, 13, len(good) - 1):
        path = tmp_path / str(at)
        path.write_bytes(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:])  # deliberately corrupted for the test
        with path.open("rb") as stream, pytest.raises(ValueError):
            list(records.frames(stream, [0]))
