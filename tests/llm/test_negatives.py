"""Hard negatives against a plain search through all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.llm import negatives

ROWS = "vec_id long, label int, embedding array<float>, score string"


def search(rows: list[tuple], every: int) -> list[tuple]:
    rows = sorted({i: (i, k, [math.floor(256 * float(np.float32(x))) for x in v]) for i, k, v, _ in rows
                   if k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}.values())
    out = []
    for anchor, label, vector in (r for r in rows if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, k) for i, k, v in rows)
        for below, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -below <= 100 * -s[0] <= 90 * -below][:10]
            out += [(anchor, positive, n, i, -below, -b) for n, (b, i, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 37])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.choice([0.0, .1, .25, rng.gauss(0, 1)]) for _ in range(4)], "x") for i in range(300)]
    rows += [(300 + i, rng.randrange(3), [.25, .25, .25, .25], None) for i in range(100)]  # equal vectors tie
    rows += [(400, 1, [0.0] * 4, "x"), (410, 2, [], "x"), (420, None, [1.0] * 4, "x"), (430, 1, None, "x"),
             (440, 1, [1.0, None], "x"), (450, 1, [float("nan")] * 4, "x"), (460, 2, [float("-inf"), 1.0], "x"), (470, 9, [1.0] * 4, "x")]
    table = spark.createDataFrame([*rows, *rows[:50]], ROWS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == search(rows, 10) and got
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, 1, [3e6, 1.0], ""), (1, 1, [3e6, 2.0], ""), (2, 2, [2e6, 1.0], ""), (3, 2, [2e6, 1.1], "")]
    got = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == search(rows, 100) and len(got) == 2
