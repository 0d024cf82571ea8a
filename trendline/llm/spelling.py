"""Variants of words: which words differ by one letter, and which of them is the usual form.

Two such words have almost the same letters. Taken as sets of (letter, how many
of it so far), they differ in at most two elements. So if the alphabet is cut
into four parts, at least two parts hold exactly the same letters in both
words. A signature names two parts and their letters; near words share one.

A single edit also leaves one half of a word as it is. Each signature therefore
includes the first or the last half, which keeps anagrams apart. Words that
share a signature are compared letter by letter.

Tables of words are joined by merging. Stored words are compact, so Spark would
take their signatures for a small table and gather them in the driver to
broadcast them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.text import lower_ascii, text_or_empty
from trendline.sources.tables import cut_lineage

LETTERS = r"([A-Za-zÀ-ÿ]+)"
MIN_COUNT = 3
MIN_LENGTH = 5
#: How many times more frequent a form must be than its variant.
FACTOR = 2
PARTS = 4


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for every run of Latin letters, with A to Z lower-cased; none for NULL texts."""
    runs = F.regexp_extract_all(lower_ascii(text_or_empty(text)), F.lit(LETTERS), F.lit(1))
    return docs.select(id_col, F.explode(runs).alias("word"))


def signatures(word: Column) -> Column:
    """The signatures of a word; two words that differ by one edit share at least one."""
    letters = F.array_sort(F.split(word, ""))

    def part(k: int) -> Column:
        # This rule deals the letters of European languages out evenly.
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) * 22 % 41 % PARTS == k), "")

    parts = [part(k) for k in range(PARTS)]
    # One half of the shorter or equally long word is left alone, so an odd length counts as both its neighbours.
    lengths = [F.floor(F.length(word) / 2).cast("int"), F.floor((F.length(word) + 1) / 2).cast("int")]
    halves = [F.concat(F.lit(end), half(word, n)) for n in lengths for end, half in (("<", F.left), (">", F.right))]
    return F.array_distinct(F.array(*(F.xxhash64(F.lit(i), F.lit(j), parts[i], parts[j], half)
                                      for i, j in combinations(range(PARTS), 2) for half in halves)))


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two of the distinct ``words`` that differ by one inserted, deleted or replaced letter."""
    keyed = words.select("word", F.explode(signatures(F.col("word"))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & (
        F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b.hint("merge"), near).select(F.col("a.word"), F.col("b.word").alias("near")).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
                        .alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at each word.

    Every round doubles the steps taken. A form is at least twice as frequent
    as its variant, so chains are short and never come back.
    """
    state = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if state.join(further.hint("merge"), "root", "left_semi").isEmpty():
            return state
        state = cut_lineage(state.join(further.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root")))


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT, min_length: int = MIN_LENGTH) -> DataFrame:
    """The usual form of every word that occurs often enough in ``words`` (``word``, a row for each occurrence).

    Returns ``word``, ``form`` (the near word with the most occurrences, the
    first in code-point order among equals, if it has at least twice as many;
    else NULL), ``root`` (the last form reached from the word, or the word
    itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``. NULL
    words don't count, and other columns are ignored.
    """
    counted = cut_lineage(words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") >= min_count))
    others = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    usual = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(counted).join(others.hint("merge"), "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("usual"))
    usual_n = -F.col("usual.less")
    is_form = usual_n >= FACTOR * F.col("n")
    found = cut_lineage(counted.join(near.hint("merge"), "word", "left").select(
        "word", F.when(is_form, F.col("usual.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, usual_n).alias("form_n")))
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
