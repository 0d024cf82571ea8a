"""Token ids as length-delimited binary records.

A record file is a sequence of frames: the payload length (8 bytes, little
endian), its masked checksum (4 bytes), the payload, and the payload's masked
checksum (4 bytes). A payload holds the ids of one document as little-endian
integers of two bytes, or four for vocabularies over 65,536 ids. A separate
index, a Parquet table, has the file and offset of every record, so training
can read records in any order. Only files named in the index count: a retried
task leaves a stray file at most.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.text import text_or_empty
from trendline.sources.tables import cut_lineage, new_work_dir, table_path

END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
HEAD, SUM = "<QI", "<I"
FRAME_BYTES = struct.calcsize(HEAD) + struct.calcsize(SUM)
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Chunks kept in a worker's memory, and the longest chunk that is kept.
CACHED, CACHED_CHARS = 1_000_000, 40
FLUSH = 4 << 20


def masked(data: bytes) -> int:
    """CRC-32, rotated and offset so that checksums of data holding checksums stay useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


class Encoder:
    """Encode texts as the tokenizer does, remembering words.

    A space between two visible characters always starts a new token, so texts
    fall apart there and each distinct piece is encoded once. Texts that name a
    special token are encoded whole.
    """

    def __init__(self, tokenizer_json: str, width: int):
        import numpy as np
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind, self.width = "<u2" if width == 2 else "<u4", width
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, text: str):
        import numpy as np

        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.kind)

    def learn(self, pieces: set[str]) -> None:
        """Encode ``pieces``, each with a space before it; all plain words in one call."""
        plain = [p for p in pieces if p and " " not in p and p == p.strip()]
        for piece in pieces.difference(plain):
            self.known[piece] = self.ids(" " + piece).tobytes()
        if plain:
            ids = self.ids(" " + " ".join(plain))
            data, starts = ids.tobytes(), (self.after_space[ids].nonzero()[0] * self.width).tolist()
            for piece, begin, end in zip(plain, starts, [*starts[1:], len(data)], strict=True):
                self.known[piece] = data[begin:end]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.ids(text).tobytes()
        first, *pieces = re.split(r"(?<=\S) ", text) if re.search(r"\s ", text) else text.split(" ")
        found = list(map(self.known.get, pieces))
        new = {piece for piece, ids in zip(pieces, found, strict=True) if ids is None}
        if new:
            self.learn(new)
            found = map(self.known.__getitem__, pieces)
        out = self.ids(first).tobytes() + b"".join(found)
        if len(self.known) > CACHED:
            self.known.clear()
        else:
            for piece in new:
                if len(piece) > CACHED_CHARS:
                    del self.known[piece]
        return out


@functools.cache
def encoder_for(tokenizer_json: str, width: int) -> Encoder:
    """One encoder for all tasks of a worker, so that known words stay known."""
    return Encoder(tokenizer_json, width)


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text: str = "text",
                  end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` in ascending id order into ``folder`` and return the stored index.

    Every text, NULL and empty ones included, becomes one record that ends with
    ``end_id``. Rows that share an id follow each other. ``folder`` must be
    reachable from all executors. The index has ``file``, ``offset``,
    ``width`` and ``id_col``.
    """
    import json

    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer = source.read()
    largest = max([end_id, *json.loads(tokenizer)["model"]["vocab"].values()])
    width = 2 if largest < 2**16 - 1 else 4

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, end = encoder_for(tokenizer, width), end_id.to_bytes(width, "little")
        system, root = _filesystem(folder)
        system.create_dir(root, recursive=True)
        name, stream, offset = f"{uuid.uuid4().hex}.records", None, 0
        for batch in batches:
            offsets, frames, held = [], [], 0
            stream = stream or system.open_output_stream(f"{root}/{name}")
            for value in batch.column(1):
                data = encoder.encode(value.as_py()) + end
                length = struct.pack("<Q", len(data))
                frames += [struct.pack(HEAD, len(data), masked(length)), data, struct.pack(SUM, masked(data))]
                offsets.append(offset)
                offset += len(data) + FRAME_BYTES
                held += len(data)
                if held >= FLUSH:
                    stream.write(b"".join(frames))
                    frames, held = [], 0
            stream.write(b"".join(frames))
            yield pa.record_batch([batch.column(0), pa.array([name] * len(offsets), pa.string()),
                                   pa.array(offsets, pa.int64()), pa.array([width] * len(offsets), pa.int32())],
                                  ["id", "file", "offset", "width"])
        if stream:
            stream.close()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(write, "id long, file string, offset long, width int").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index").withColumnRenamed("id", id_col)


def frames(stream, offsets: list[int]) -> Iterator[bytes]:
    """The payloads at ``offsets``; a frame that fails a checksum raises."""
    for offset in offsets:
        stream.seek(offset)
        length, length_sum = struct.unpack(HEAD, stream.read(struct.calcsize(HEAD)))
        if masked(struct.pack("<Q", length)) != length_sum:
            raise ValueError(f"damaged record length at {offset}")
        data = stream.read(length)
        if masked(data) != struct.unpack(SUM, stream.read(struct.calcsize(SUM)))[0]:
            raise ValueError(f"damaged record at {offset}")
        yield data


def read_records(index: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read the records of ``index`` back: ``id_col``, ``file``, ``offset`` and ``ids`` as packed 32-bit integers."""
    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        system, root = _filesystem(folder)
        name, stream = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, ids = batch.slice(at, 500), []
                for file, offset, width in zip(*(part.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                    if file != name:
                        name, stream = file, system.open_input_file(f"{root}/{file}")
                    data = next(frames(stream, [offset]))
                    ids.append(np.frombuffer(data, "<u2" if width == 2 else "<u4").astype("<u4").tobytes())
                yield pa.record_batch([part.column(0), part.column(1), part.column(2), pa.array(ids, pa.binary())],
                                      ["id", "file", "offset", "ids"])

    found = index.select(F.col(id_col).alias("id"), "file", "offset", "width").mapInArrow(
        read, "id long, file string, offset long, ids binary")
    return found.withColumnRenamed("id", id_col)


def record_digests(records: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per record its place in the whole sequence of ids, its length and its checksum."""
    slim = cut_lineage(records.select(id_col, "file", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                      F.crc32("ids").alias("ids_crc32")))
    files = slim.groupBy("file").agg(F.min(id_col).alias("_first"), F.max(id_col).alias("_last"), F.sum("n_tokens").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(F.col("_first").asc_nulls_first(), "_last", "file")) - F.col("_n")  # a row a file
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("offset")) - F.col("n_tokens")
    return slim.withColumn("_within", within).join(files.select("file", before.alias("_before")), "file").select(
        id_col, (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32")


def written_records(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as records to a new shared folder and describe what was read back."""
    folder = new_work_dir(spark, "records")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return record_digests(read_records(write_records(docs, folder, path), folder))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a token record: start, length and checksum of its ids."""
    return written_records(spark, spark.read.parquet(table_path(data_dir, "documents")))
