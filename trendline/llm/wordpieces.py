"""Texts to the token ids of a word-based BPE vocabulary, and ids back to text.

Such a vocabulary never joins characters across white space, so a text's ids
are the ids of its words in a row. A corpus has far fewer distinct words than
words, so every distinct word is encoded once:

* Texts are taken in blocks. A block keeps its distinct words and, for every
  word of its texts, a number that says which of them stands there.
* The distinct words of all blocks are dealt out by hash, which brings equal
  words together. Each is encoded once and its ids go back to its blocks.
* The numbers put the ids in the places of the words.

Only words, ids and compressed numbers are shuffled, never the texts.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.text import text_or_empty
from trendline.sources.tables import bucketed, table_path

TOKENIZER = "word_bpe_49k.json"
#: A block ends with the text that brings it to this many bytes, which bounds the memory of a task.
BLOCK_BYTES = 16 << 20
#: Texts whose ids are put in place together.
SLICE = 500


def _packed(numbers: np.ndarray) -> bytes:
    """Mostly small integers, compressed: all lowest bytes first, all highest last."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    import zstandard

    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _in_blocks(column) -> Iterator[slice]:
    """Slices of an Arrow column of texts, each of about ``BLOCK_BYTES``."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = int(np.searchsorted(ends, before + BLOCK_BYTES)) + 1
        yield slice(low, min(high, len(ends)))
        low = high


def _split(shares: int):
    """Blocks of texts: ids, words in each text, which word stands where, and the distinct words by share.

    The word of rank ``r`` in share ``s`` has the number ``r * shares + s``.
    Frequent words rank first, so most numbers are small.
    """
    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import zstandard

        for batch in batches:
            for part in _in_blocks(batch.column(1)):
                ids, texts = (batch.column(k)[part] for k in (0, 1))
                found = pc.ascii_split_whitespace(texts)
                coded = found.flatten().dictionary_encode()
                places, words = coded.indices.to_numpy(), [word.encode() for word in coded.dictionary.to_pylist()]
                share = np.fromiter((crc32(word) % shares for word in words), np.int64, len(words))
                order = np.lexsort((-np.bincount(places, minlength=len(words)), share))
                used, begin, sizes = np.unique(share[order], return_index=True, return_counts=True)
                numbers = np.empty(len(words), np.int64)
                numbers[order] = (np.arange(len(words)) - np.repeat(begin, sizes)) * shares + share[order]
                vocabulary = [{"share": s, "words": zstandard.compress(b" ".join(words[k] for k in order[a:a + n]))}
                              for s, a, n in zip(used.tolist(), begin.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch([
                    pa.array([uuid.uuid4().hex]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                    pa.array([_packed(pc.list_value_length(found).to_numpy())], pa.binary()),
                    pa.array([_packed(numbers[places])], pa.binary()),
                    pa.array([vocabulary], pa.list_(pa.struct([("share", pa.int32()), ("words", pa.binary())])))],
                    ["block", "ids", "lengths", "places", "vocabulary"])
    return split


class Words:
    """The ids of words, each encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> list[bytes]:
        """Per word its ids as packed 32-bit integers."""
        new = [word for word in words if word not in self.known]
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(new, encoded, strict=True))
        return [self.known[word] for word in words]


@functools.cache
def _tokenizer_words(tokenizer_json: str) -> Words:
    """One tokenizer for all tasks of a worker."""
    return Words(tokenizer_json)


def _encode(tokenizer_json: str):
    """Per row of words the number of ids of each, and the ids."""
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        words = _tokenizer_words(tokenizer_json)
        words.known.clear()  # another share has other words
        for batch in batches:
            found = [words.ids(zstandard.decompress(row.as_py()).split(b" ")) for row in batch.column(2)]
            lengths = [_packed(np.fromiter((len(i) // 4 for i in ids), np.uint32, len(ids))) for ids in found]
            joined = [_packed(np.frombuffer(b"".join(ids), "<u4")) for ids in found]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(lengths, pa.binary()), pa.array(joined, pa.binary())],
                                  ["block", "share", "n_ids", "word_ids"])
    return encode


def _place(shares: int):
    """The ids of every text of a block, from the ids of its distinct words."""
    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for ids, lengths, places, found in zip(*batch.columns, strict=True):
                ids, places = ids.as_py(), _unpacked(places.as_py())
                numbers, sizes, tokens = [], [], []
                for share in found.as_py():
                    sizes.append(_unpacked(share["n_ids"]))
                    tokens.append(_unpacked(share["word_ids"]))
                    numbers.append(np.arange(len(sizes[-1])) * shares + share["share"])
                numbers, sizes, tokens = map(np.concatenate, (numbers, sizes, tokens))
                size_of, start_of = np.zeros((2, numbers.max() + 1), np.int64)
                size_of[numbers], start_of[numbers] = sizes, np.cumsum(sizes) - sizes
                limits = np.concatenate(([0], np.cumsum(_unpacked(lengths.as_py()), dtype=np.int64)))
                for at in range(0, len(ids), SLICE):
                    bounds = limits[at:at + SLICE + 1]
                    here = places[bounds[0]:bounds[-1]]
                    ends = np.concatenate(([0], np.cumsum(size_of[here])))
                    which = np.repeat(start_of[here] - ends[:-1], size_of[here]) + np.arange(ends[-1])
                    yield pa.record_batch([
                        pa.array(ids[at:at + SLICE], pa.int64()), pa.ListArray.from_arrays(
                            pa.array(ends[bounds - bounds[0]], pa.int32()), pa.array(tokens[which].view(np.int32)))], ["id", "tokens"])
    return place


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``tokens``, the ids of every text without special tokens around it.

    NULL and blank texts have no tokens. Rows that share an id stay separate
    rows, and other columns of ``docs`` are ignored. The tokenizer must treat
    white space only as a boundary, as vocabularies with word ends do; its
    settings for truncation and padding don't apply.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer = source.read()
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = bucketed(docs.select(F.col(id_col).cast("long"), text_or_empty(text)).mapInArrow(
        _split(shares), "block string, ids array<long>, lengths binary, places binary,"
                        " vocabulary array<struct<share: int, words: binary>>"), "block", shares)
    words = blocks.select("block", F.inline("vocabulary")).repartition(shares, "share")
    encoded = words.mapInArrow(_encode(tokenizer), "block string, share int, n_ids binary, word_ids binary")
    by_block = encoded.groupBy("block").agg(F.collect_list(F.struct("share", "n_ids", "word_ids")).alias("found"))
    return blocks.join(by_block, "block").select("ids", "lengths", "places", "found").mapInArrow(
        _place(shares), "id long, tokens array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer_path: str, ids: str = "tokens", text: str = "text") -> DataFrame:
    """``tokens`` with the column ``text``: the pieces of its ``ids``, special ones included, joined by spaces.

    Ids without a piece are left out; NULL stays NULL. The table of ids and
    pieces is no larger than the vocabulary, so it goes to every task as one
    constant array and is joined by position.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        content = json.load(source)
    table = {i: piece for piece, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    pieces = F.split(F.lit(" ".join(table.get(i, "") for i in range(max(table) + 1))), " ")
    return tokens.withColumn(text, F.array_join(F.transform(ids, lambda i: F.nullif(F.get(pieces, i), F.lit(""))), " "))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and digests of their ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = encode(spark.read.parquet(table_path(data_dir, "documents")), path)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return decode(tokens, path).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                                       F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
