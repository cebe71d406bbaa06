"""Order-free comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("log_messages", "sample_messages", "consumer_offsets", "node_traffic")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_df, folder: str, sql: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the reference rows, as messages (empty when equal)."""
    cols, ref = duck_rows(folder, sql)
    got = [tuple(_norm(r[c]) for c in spark_df.columns) for r in spark_df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} reference {cols}")
        return problems
    if len(got) != len(ref):
        problems.append(f"row counts differ: spark {len(got)} reference {len(ref)}")
    got.sort(key=_key)
    ref.sort(key=_key)
    for a, b in zip(got, ref):
        if len(problems) >= limit:
            break
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a!r} != reference {b!r}")
    return problems
