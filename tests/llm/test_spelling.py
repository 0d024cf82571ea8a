"""Spelling variants against a plain search for near words."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trendline.llm import spelling


def near_of(words: set[str]) -> dict[str, set[str]]:
    """For each word those that differ by one letter, found by blanking out or leaving out every letter in turn."""
    blanked, near = defaultdict(set), {w: set() for w in words}
    for w in words:
        for k in range(len(w)):
            blanked[w[:k], w[k + 1:]].add(w)
            if (shorter := w[:k] + w[k + 1:]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in blanked.values():
        for w in group if len(group) > 1 else ():
            near[w] |= group - {w}
    return near


def variants(words: list[str | None]) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 5).items() if c >= 3}
    near = near_of(set(n))
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    words = [None, "", "short", "tiny"]
    for _ in range(60):  # made-up words and their misspellings
        word = "".join(rng.choice("abcdeéßÿz") for _ in range(rng.randint(8, 12)))
        for size in (40, 18, 8, 3, 2):
            words += [word] * size
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice("abcé"), word[at] + rng.choice("xyz")]) + word[at + 1:]
    words += ["x" * 3000] * 3 + ["x" * 3001] * 9 + ["\U0001f600bcdef"] * 3 + ["\U0001f601bcdef"] * 7
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = spelling.spelling_variants(table).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) ^ variants(words) == set()
    assert sum(r.root not in (r.word, r.form) for r in got) > 5
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't stop, ÀÉ x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, w) for w in ("don", "t", "stop", "ÀÉ", "x", "y")]


def test_words_are_not_gathered_for_a_broadcast(spark, capsys):
    words = spark.createDataFrame([("letter",), ("letters",)] * 3, "word string")
    spelling.near_words(words.distinct()).explain()
    spelling.last_forms(words.filter("word = 'letter'").select("word", F.lit("letters").alias("form")).distinct()).explain()
    spelling.spelling_variants(words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
