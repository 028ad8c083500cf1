"""Compare a Spark job's result with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["regions", "customer_nodes", "customer_transactions", "txn_feed", "allocation_groups"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    return got, want
