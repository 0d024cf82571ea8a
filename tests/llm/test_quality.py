"""The measures against a plain reading of the rules, and the adaptive verdicts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendline.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def test_measures_of_odd_texts(spark):
    run = "a b c d e f g h"
    texts = [None, "", " \t\n\x0b", "one", run, f"{run} {run}", f"{run}\n{run} x\n{run}", "a " * 40,
             "x\nx\n \n \nx ", "éé \U0001f600  z #$%", f"x {run} y {run} z h {run[2:]}",
             "# 1 \n\n# 1 ", "w " * 5000]
    rows = [(i, t, None if i % 2 else "en", "s") for i, t in enumerate(texts)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n", max_size=120), min_size=1, max_size=30))
def test_measures_of_random_texts(spark, texts):
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    for r in quality.with_measures(spark.createDataFrame(rows, SCHEMA)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])


def test_thresholds_follow_the_source(spark):
    """Symbols are normal in one source and an outlier in the other."""
    plain = " ".join(f"word{i}" for i in range(30))
    marked = " ".join(f"<w{i}>" for i in range(30))
    rows = [(i, f"{plain} {i}", "en", "prose") for i in range(60)] + [(99, marked, "en", "prose")]
    rows += [(100 + i, f"{marked} {i}", "en", "code") for i in range(60)]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, SCHEMA), min_group=50).collect()}
    assert [i for i, kept in got.items() if not kept] == [99]


def test_junk_does_not_raise_the_fence_of_its_source(spark):
    """Two fifths of the source are symbols, made up for the test."""
    plain, junk = " ".join(f"word{i}" for i in range(30)), " ".join(f"#w{i}|" for i in range(30))
    rows = [(i, f"{junk if i % 5 < 2 else plain} {i}", "en", "mixed") for i in range(100)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), min_group=50).collect()
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(100) if i % 5 < 2}


def test_every_fence_can_reject(spark):
    """Each text passes the fixed rules and breaks one fence."""
    plain = " ".join(f"word{i}" for i in range(30))
    odd = {"word_length": " ".join(f"{'long' * 5}{i}" for i in range(30)), "symbol_rate": f"{plain} {'# ' * 6}",
           "dup_line_rate": "\n".join(f"word{i}\nyes" for i in range(30))}
    assert set(odd) == set(quality.RATES)
    rows = [(i, f"{plain} {i}", "en", "s") for i in range(60)] + [(100 + i, t, "en", "s") for i, t in enumerate(odd.values())]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), min_group=50).collect()
    assert {r.doc_id for r in got if not r.kept} == {100, 101, 102} and not any(r.base_failed for r in got)


def test_empty_table_and_clashing_columns(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b", "en", "s", 7, "x")]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA + ", n_words int, kept string")).first()
    assert (got.n_words, got.kept, got.base_failed) == (2, False, True)


def test_measures_of_the_stored_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in quality.quality_verdicts(spark, odd_dir).collect():
        text = texts[r.doc_id]
        if len(text or "") < 3000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text)
