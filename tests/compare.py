"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["observations", "catalog", "calendar", "ledger", "payloads", "gap_history", "offence_months",
          "outbox", "calendar_pages", "payload_indicators"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, base_dir: str, ignore: tuple[str, ...] = ()):
    cols, expected = duck_rows(sql, base_dir)
    got_cols = df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = sorted((tuple(_norm(r[i]) for i in keep) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(r[i]) for i in keep) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} vs {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
