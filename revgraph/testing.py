"""Compare a Spark result with the same query stated in SQL and run by DuckDB.

Used by the test suite: both sides are reduced to sorted lists of
canonical Python values, so row order, timestamp zones and numeric types
(DECIMAL against HUGEINT, INT against BIGINT) do not cause false alarms.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame

VIEW_TABLES = ("wiki_pages", "category_links", "raw_revisions", "contributions", "sync_targets",
               "revision_store", "store_diffs", "edge_lines", "title_lists", "category_templates")


def duckdb_connection(tables_dir: str):
    """A DuckDB connection in UTC with every landed table as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canon(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=_sort_key)


def compare(df: DataFrame, con, sql: str, max_report: int = 5) -> tuple[bool, str]:
    """Run ``sql`` on ``con`` and compare its rows with ``df``'s as multisets.

    Returns ``(equal, message)``; the message names the column lists when
    they differ, else row counts and a few rows found on one side only.
    """
    spark_cols = df.columns
    rel = con.sql(sql)
    sql_cols = [c for c in rel.columns]
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        return False, f"columns differ: spark={spark_cols} sql={sql_cols}"
    left = canonical_rows(df.collect())
    right = canonical_rows(rel.fetchall())
    if left == right:
        return True, f"{len(left)} rows equal"
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:max_report]
    only_r = list((rc - lc).elements())[:max_report]
    return False, (f"spark={len(left)} rows, sql={len(right)} rows; "
                   f"only in spark: {only_l}; only in sql: {only_r}")
