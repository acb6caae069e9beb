"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["products", "users", "interactions", "experiment_arms", "exposures", "actions",
               "request_log", "rec_requests", "alert_rules", "retrain_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Plain comparable Python values: floats stay floats, times become epoch seconds."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return (False, f"{v:.3f}")
    if isinstance(v, tuple):
        return (False, tuple(_coarse(x) for x in v))
    return (v is None, str(v))


def _key(row):
    return tuple(_coarse(x) for x in row)


def close(a, b, rel: float = 1e-6, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    res = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in res), key=_key)


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-6) -> None:
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
