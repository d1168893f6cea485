"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("map_objects", "object_changes", "elevation_samples", "scenarios",
          "customer", "supplier", "orders", "lineitem")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


class _Approx(float):
    """A float that groups with values within a relative 1e-9 (sums of
    doubles in another order differ in the last bits)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _Approx(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _key(row):
    """Sort key: exact fields as text, floats rounded coarsely."""
    return tuple(f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row)


def multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(df, sql: str, data_dir: str, limit: int = 5):
    """Empty string when equal as multisets, else a short description."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} duckdb {dcols}"
    a, b = multiset(srows), multiset(drows)
    if len(a) == len(b) and all(x == y for x, y in zip(a, b)):
        return ""
    rest = list(b)
    only_s = []
    for row in a:
        for i, other in enumerate(rest):
            if row == other:
                del rest[i]
                break
        else:
            only_s.append(row)
    return (f"rows differ: spark {len(srows)} duckdb {len(drows)}; "
            f"only in spark {only_s[:limit]}; only in duckdb {rest[:limit]}")
