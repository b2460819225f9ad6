"""Helpers to compare a job's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ["sensor_readings", "sensor_switches", "login_log", "user_actions", "chat_messages",
          "keyword_rules", "blocked_terms", "share_lines", "roster_csv", "student_lines"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    frame = duckdb_frame(sql, data_dir)
    frame = frame.astype(object).where(frame.notna(), None)
    return list(frame.columns), [tuple(r) for r in frame.itertuples(index=False, name=None)]


def compare(df, sql: str, data_dir: str, digits: int = 6) -> str | None:
    """None when the job's rows equal the SQL's rows as multisets, else a report."""
    cols, expected = duck_rows(sql, data_dir)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = normalized_rows(spark_rows(df), digits)
    want = normalized_rows(expected, digits)
    if got == want:
        return None
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    return f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
