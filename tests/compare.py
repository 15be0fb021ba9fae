"""Run a job and its reference SQL over the same tables and diff the rows."""

from __future__ import annotations

import datetime as _dt
import math
import os

TABLES = [
    "assets", "trade_frames", "tick_messages", "minute_bars", "market_snapshots", "market_responses",
    "ohlc_candles", "candle_responses",
]


def duckdb_rows(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB (UTC) with every raw table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((1, 0.0, str(v)))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
            return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-9,
         ordered: bool = False) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: job {len(a)}, sql {len(b)}")
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q, rel, abs_) for p, q in zip(x, y)):
            problems.append(f"row {i}: job {x} != sql {y}")
            if len(problems) > 8:
                break
    return problems
