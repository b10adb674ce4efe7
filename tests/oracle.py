"""Comparing a Spark job's rows with SQL run by DuckDB over the same tables."""

import datetime
import math
from collections import Counter
from decimal import Decimal

TABLES = ("trips", "schedule_responses", "fare_responses", "leg_log", "run_log", "collection_runs", "customer", "nation")


def canon(v):
    """A comparable text for a value from either engine."""
    if v is None:
        return "None"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        v = float(v) if isinstance(v, Decimal) else v
        if isinstance(v, int):
            return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in sorted(v.items())) + "}"
    return str(v)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(spark_df, data_dir: str, sql: str, limit: int = 8):
    """Returns a list of differences (empty when the bags are equal)."""
    cols = spark_df.columns
    names, rows = duckdb_rows(data_dir, sql)
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"columns missing from the SQL: {missing}"]
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(canon(r[i]) for i in idx) for r in rows)
    got = Counter(tuple(canon(v) for v in r) for r in spark_df.collect())
    if want == got:
        return []
    extra = list((got - want).items())[:limit]
    lost = list((want - got).items())[:limit]
    return [f"spark rows {sum(got.values())}, sql rows {sum(want.values())}",
            *[f"only spark: {dict(zip(cols, r))} x{n}" for r, n in extra],
            *[f"only sql: {dict(zip(cols, r))} x{n}" for r, n in lost]]
