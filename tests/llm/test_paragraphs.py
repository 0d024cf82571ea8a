"""Repeated paragraphs, exact and edited, are removed; everything else stays."""

import random

from trendline.llm.lines import bitmaps_of, without_copies
from trendline.llm.paragraphs import repeated_paragraphs, tuned_bands, without_repeats


def test_first_paragraph_stays(spark):
    rng = random.Random(2)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = fresh(60)
    edited = passage.rsplit(" ", 2)[0] + " changed ending"
    half = passage[: len(passage) // 2] + " " + fresh(40)
    rows = [(1, f"{fresh(30)}\n{passage}"), (2, f"{passage}\n{fresh(25)}\n{passage}"), (3, f"a b\n{edited}\na b"),
            (4, half), (5, None), (6, ""), (7, "short line\nshort line"), (8, "a b\na b")]
    rows += [(i, fresh(50)) for i in range(20, 60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[:2]], "doc_id long, text string, line string")
    got = {(r.doc_id, r.line) for r in repeated_paragraphs(docs).collect()}
    assert got == {(2, 0), (2, 2), (3, 1)}
    left = {r.doc_id: r.text for r in without_copies(docs, bitmaps_of(repeated_paragraphs(docs))).collect()}
    assert left[3] == "a b\na b" and left[1] == rows[0][1]
    assert repeated_paragraphs(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for recall in (0.9, 0.99, 0.9999):
        bands = tuned_bands(recall)
        assert 1 - (1 - 0.8**3) ** bands >= recall > 1 - (1 - 0.8**3) ** (bands - 1)


def without_earlier_runs(rows, length=50):
    """The words left when runs of ``length`` words that stand further up or in an earlier document go."""
    earlier, out = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        own, gone = {}, set()
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            if run in earlier or i - own.setdefault(run, i) >= length:
                gone |= set(range(i, i + length))
        earlier |= set(own)
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return out


def test_passages_inside_other_lines_and_over_line_breaks(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    wrapped = lambda words, n: "\n".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))
    passage = fresh(200)
    rows = [(1, " ".join(fresh(90) + passage + fresh(70))), (2, wrapped(fresh(30) + passage[:80] + fresh(9), 7)),
            (3, "x " * 300), (4, wrapped(passage[100:160] + fresh(200) + passage[100:160], 11))]
    for i in range(5, 60):
        at, size = rng.randrange(150), rng.choice([30, 49, 50, 51, 75, 120])
        rows.append((i, wrapped(fresh(rng.randrange(150, 200)) + passage[at:at + size] + fresh(150), rng.choice([8, 19, 1000]))))
    docs = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert {i: r.kept.split() for i, r in got.items()} == without_earlier_runs(rows)
    assert got[1].kept == rows[0][1] and got[1].n_removed == 0 and got[2].n_removed == 12
    assert without_repeats(docs.limit(0)).count() == 0
