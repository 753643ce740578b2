"""Comparison helpers: Spark results against DuckDB reference SQL or Python."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb

from rulecast.operators.sql import reference_sql

TABLES = ("feed", "device_state", "message_rules", "rule_edits", "time_rules")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return {k: _canon(x) for k, x in v.items()}


def canonical_json(text: str) -> str:
    """JSON text with numbers compared by value and object keys sorted."""
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return json.dumps(_canon(value), sort_keys=True, ensure_ascii=False)


def norm(value, as_json: bool = False):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, float):
        return round(value, 6)
    if as_json and isinstance(value, str):
        return canonical_json(value)
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, as_json)) for k, v in value.items()))
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not isinstance(value, str)):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(norm(v, as_json) for v in items)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(records, cols, json_cols=()):
    return sorted(
        (tuple(norm(r[c], c in json_cols) for c in cols) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df, cols, json_cols=()):
    return rows_of([r.asDict() for r in df.select(*cols).collect()], cols, json_cols)


def duck_rows(con, sql, cols, json_cols=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, cols, json_cols)


def assert_same(df, base_dir, name, cols=None, json_cols=()):
    con = duck(base_dir)
    if cols is None:
        cols = [d[0] for d in con.execute(f"SELECT * FROM ({reference_sql(name)}) LIMIT 0").description]
    want = duck_rows(con, reference_sql(name), cols, json_cols)
    got = spark_rows(df, cols, json_cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
