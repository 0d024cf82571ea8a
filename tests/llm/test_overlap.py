"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from trendline.llm import graph, overlap
from trendline.llm.graph import components
from trendline.llm.shingles import shingle_sets
from trendline.sources.tables import cut_lineage, setting

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Éa", "b", "CC", "dd", "e.", "f"]) + str(rng.randrange(40))
    rows = [None, "", " \n", "a b", "A  b", "a b c", "x", "X", "a b c d e", "a b c d e f"]
    passage = " ".join(word() for _ in range(60))
    for size in (6, 12, 30, 60, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(rng.choice([1, 2, 9])):
                copy = base[:]
                for _ in range(rng.randrange(1 + size // 40 + (size > 20))):
                    copy[rng.randrange(size)] = word()
                rows.append(rng.choice([" ", "\t", "\n"]).join(copy[: size - rng.randrange(2)]))
                if rng.random() < 0.2:
                    rows.append(f"{passage} {rows[-1]}")
    rng.shuffle(rows)
    return list(enumerate(rows))


def run(spark, rows):
    got = overlap.near_duplicates(spark.createDataFrame(rows, "id long, text string")).collect()
    return {r.id: (r.n_shingles, r.component) for r in got}


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up(1)
    assert run(spark, rows + rows[:3]) == expected(rows)
    monkeypatch.setattr(overlap, "TASK_CHARS", 3000)  # several blocks for each large neighbourhood
    assert run(spark, rows) == expected(rows)


def test_stored_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    got = {r[0]: tuple(r)[1:] for r in overlap.similar_documents(spark, odd_dir).collect()}
    assert got == expected(rows)


def test_components_and_empty_table(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (70, 70)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}
    assert run(spark, []) == {}


def test_long_words_with_regular_letters_differ():
    """Words of a Thue-Morse sequence and its complement are equal under a hash by powers of one base."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    first, second = shingle_sets([word, word.translate(str.maketrans("ab", "ba"))])
    assert first[0] != second[0]


def test_band_keys_are_shuffled_once(spark, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return cut_lineage(df)

    monkeypatch.setattr(graph, "cut_lineage", explained)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert run(spark, [(1, "a b"), (2, "A  b"), (3, "c")]) == {1: (1, 1), 2: (1, 1), 3: (1, 3)}
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key#") == 1


def test_only_texts_with_neighbours_are_joined(spark):
    items = spark.range(-5000, 5000).selectExpr("id", "'text' AS text")
    wanted = set(range(-5000, 5000, 100))
    found = {r.id for r in overlap.mostly_among(items, spark.createDataFrame([(i,) for i in wanted], "id long")).collect()}
    assert wanted <= found and len(found) < 110
