"""Shingle sets and their signatures, hashed with NumPy a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

WORDS = 5
#: Texts are hashed together up to this many characters, which bounds the memory of a task.
BLOCK = 1 << 20
#: Rows are handed back to Spark in batches of about this many.
BATCH = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _letters() -> np.ndarray:
    """The hash of every byte; A to Z count as a to z."""
    data = np.arange(256, dtype=np.uint64)
    data[65:91] += np.uint64(32)
    return mix(data + np.uint64(1))


@cache
def _factors(count: int, start: int) -> np.ndarray:
    """An odd factor for each of ``count`` places."""
    return mix(np.arange(count, dtype=np.uint64) + np.uint64(start)) | np.uint64(1)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word between ASCII white space; A to Z count as a to z."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    letters = _letters()[data[~space]]
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    within = np.arange(len(letters)) - np.repeat(first, lengths)
    # Each place has a factor of its own; with powers of one base, certain long words would be equal.
    longest = int(lengths.max())
    factors = _factors(64, 1000) if longest <= 64 else mix(np.arange(longest, dtype=np.uint64) + np.uint64(1000)) | np.uint64(1)
    return starts, mix(np.add.reduceat(letters * factors[within], first))


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of five-word shingles of each text.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size + len(texts[at]) <= BLOCK):
            block.append((texts[at] or "").encode("utf-8", "surrogatepass"))
            size += len(block[-1])
            at += 1
        data = np.frombuffer(b"\n".join(block), np.uint8)
        starts, words = word_hashes(data)
        limits = np.cumsum([len(b) + 1 for b in block])
        ends = np.searchsorted(starts, limits)
        factors = _factors(WORDS, 1)
        n = len(words) - WORDS + 1
        runs = mix(sum(words[k:k + n] * factors[k] for k in range(WORDS))) if n > 0 else words[:0]
        begin = 0
        for end in ends:
            count = end - begin
            if count >= WORDS:
                yield distinct(runs[begin:end - WORDS + 1])
            elif count:
                short = words[begin:end] * factors[:count]
                yield mix(np.add.reduce(short, keepdims=True) + np.uint64(count))
            else:
                yield words[:0]
            begin = end


@cache
def _detours(bins: int) -> np.ndarray:
    rng = np.random.default_rng(11)
    return np.argsort(rng.random((bins, bins)), axis=1).astype(np.uint16)


def band_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of a min-hash signature; equal sets share all keys.

    The hash range is cut into ``bands * rows`` bins and each gives its smallest
    hash. An empty bin borrows from the first filled bin of its own random
    order, so each position agrees with a probability equal to the similarity.
    """
    bins = bands * rows
    bin_of = (((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).view(np.int64)
    signature, empty = np.zeros(bins, np.uint64), np.ones(bins, bool)
    # Hashes ascend, so the last one written to a bin is its smallest.
    signature[bin_of[::-1]] = hashes[::-1]
    empty[bin_of] = False
    missing = empty.nonzero()[0]
    if len(missing):
        filled = (~empty).nonzero()[0]
        signature[missing] = signature[filled[_detours(bins)[missing[:, None], filled].argmin(axis=1)]]
    return mix(np.add.reduce((signature * _factors(bins, 77)).reshape(bands, rows), axis=1) + np.arange(bands, dtype=np.uint64))


def batched(rows: Iterator, names: list[str]) -> Iterator:
    """Record batches from ``rows``, each a document and one array for every further column."""
    import pyarrow as pa

    parts, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(names)
        return pa.record_batch([pa.array(c.view(np.int64)) for c in columns], names)

    for doc_id, *columns in rows:
        parts.append([np.full(len(columns[0]), doc_id, np.int64), *columns])
        size += len(columns[0])
        if size >= BATCH:
            yield batch()
            parts, size = [], 0
    yield batch()
