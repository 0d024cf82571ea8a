"""Property tests against brute-force Python versions of the trimming and the merge."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendline.functions.labels import MONTH_NAMES
from trendline.operators import cleaning
from trendline.operators import exports as ops
from trendline.sources import schemas

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_trim(values, threshold, k):
    for start in range(len(values) - k + 1):
        window = values[start:start + k]
        if all(v is not None and v >= threshold for v in window):
            return len(values) - start
    return len(values)


series = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 100.0, 499.99, 500.0, 800.0])), min_size=0, max_size=14)


@SETTINGS
@given(data=st.lists(series, min_size=1, max_size=4), k=st.integers(1, 4))
def test_trimming_matches_brute_force(spark, data, k):
    rows = []
    for g, values in enumerate(data):
        for i, v in enumerate(values):
            rows.append((g, f"G{g}", f"{MONTH_NAMES[i % 12]} {2020 + i // 12}", v, 1))
    df = spark.createDataFrame(rows, schemas.RAW_HISTORY)
    got = {r.game_name: r["count"] for r in cleaning.trim_leading_noise(df, 500.0, k).groupBy("game_name").count().collect()}
    expected = {f"G{g}": brute_trim(values, 500.0, k) for g, values in enumerate(data) if values}
    assert got == expected
    again = cleaning.trim_leading_noise(cleaning.trim_leading_noise(df, 500.0, k).drop("date"), 500.0, k)
    assert again.count() == sum(expected.values())


version = st.tuples(st.integers(1, 3), st.sampled_from(["May 2020", "June 2020"]),
                    st.one_of(st.none(), st.sampled_from([1.0, 2.0])), st.one_of(st.none(), st.sampled_from([1, 2])),
                    st.integers(1, 3), st.integers(0, 2), st.sampled_from([None, "a", "b"]))


@SETTINGS
@given(rows=st.lists(version, min_size=1, max_size=20))
def test_merge_matches_brute_force(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    data = [(a, name, m, avg, peak, run, t0 + dt.timedelta(days=d)) for a, m, avg, peak, run, d, name in rows]
    df = spark.createDataFrame(data, schemas.HISTORY_EXPORTS)

    def rank(r):
        a, name, m, avg, peak, run, ts = r
        return (ts, run, avg is not None, avg or 0.0, peak is not None, peak or 0,
                name is not None, tuple(-ord(c) for c in (name or "")))

    best = {}
    for r in data:
        key = (r[0], r[2])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    got = {(r.appid, r.month): tuple(r) for r in ops.current_history(df).collect()}
    assert got == {k: v for k, v in best.items()}
