"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["crawl_runs", "chart_pages", "history_exports", "watchlist", "model_specs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(tuple(v), digits)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _split(value, floats):
    """Canonical value with every float replaced by a marker; floats collected in order."""
    if isinstance(value, float) and not (math.isnan(value) or math.isinf(value)):
        floats.append(value)
        return "<f>"
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(_split(x, floats) for x in value)
    return canon(value)


def _close(a, b, rel):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b)) and len(a) == len(b)


def assert_same(spark_df, con, sql: str, rel: float = 1e-6):
    """Same multiset of rows: exact on non-float fields, floats within ``rel``."""
    def groups(rows):
        out = collections.defaultdict(list)
        for r in rows:
            floats = []
            key = _split(tuple(r), floats)
            out[key].append(tuple(floats))
        return out

    got = groups(spark_df.collect())
    exp = groups(con.execute(sql).fetchall())
    missing = {k: len(v) for k, v in exp.items() if len(got.get(k, [])) != len(v)}
    extra = {k: len(v) for k, v in got.items() if len(exp.get(k, [])) != len(v)}
    assert not missing and not extra, (
        f"row keys differ; expected-only e.g. {list(missing)[:3]}; result-only e.g. {list(extra)[:3]}")
    bad = []
    for k, exp_floats in exp.items():
        for a, b in zip(sorted(got[k]), sorted(exp_floats)):
            if not _close(a, b, rel):
                bad.append((k, a, b))
    assert not bad, f"{len(bad)} rows differ in float values, e.g. {bad[:3]}"
    return sum(len(v) for v in got.values())
