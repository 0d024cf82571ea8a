"""Native column expressions for words, shared by the operators that run without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
NO_STRINGS = "array<string>"


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Words between ASCII white space; no words for a blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast(NO_STRINGS)).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it.

    A plain column is copied to each place that reads it whenever the optimizer
    merges projections or moves a filter below them.
    """
    return F.transform(F.array(value), use)[0]


def window_hashes(word_array: Column, length: int) -> Column:
    """One 64-bit hash per run of ``length`` consecutive words, in order.

    Runs are built from shorter ones (1, 2, 4, ... words), each step hashing
    two overlapping or adjacent parts, so the cost per word grows with the
    logarithm of the length.
    """
    def joined(step: int) -> Callable[[Column], Column]:
        def join(runs: Column) -> Column:
            n = F.greatest(F.size(runs) - step, F.lit(0))
            return F.zip_with(F.slice(runs, 1, n), F.slice(runs, step + 1, n), lambda a, b: F.xxhash64(a, b))
        return join

    hashes, have = F.transform(word_array, lambda word: F.xxhash64(word)), 1
    while have < length:
        step = min(have, length - have)
        hashes, have = bound(hashes, joined(step)), have + step
    return hashes


ITEM_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Normalised words of letters and digits: A to Z lower-cased, ASCII punctuation and white space dropped."""
    return F.array_remove(F.split(lower_ascii(text), ITEM_GAP), "")
