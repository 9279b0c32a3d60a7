"""Order-insensitive comparison of Spark rows with DuckDB rows.

Values are normalized to plain Python: instants to naive UTC datetimes,
doubles rounded to 9 significant digits, maps to sorted item tuples, JSON
object text to its parsed form.  Results are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str):
        if v.startswith("{") and v.endswith("}"):
            try:
                return ("json", norm(json.loads(v)))
            except ValueError:
                return v
        return v
    if isinstance(v, dict):
        return ("map", tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    g, w = Counter(map(repr, got)), Counter(map(repr, want))
    extra, missing = list((g - w).elements()), list((w - g).elements())
    if not extra and not missing:
        return ""
    return (f"{len(got)} rows vs {len(want)} expected; {len(extra)} unexpected, {len(missing)} missing\n"
            f"unexpected: {extra[:limit]}\nmissing: {missing[:limit]}")
