"""Order-insensitive comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "customs_reports", "hs_catalogue", "due_diligence_codes", "placebo_codes", "policy_members",
    "law_members", "forestry_stats", "forestry_params", "item_products",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            # Differences of equal sums summed in another order.
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Spark rows equal the SQL rows as multisets (floats to 9 significant digits, 1e-9 absolute)."""
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (spark_df.columns, rel.columns)
    expected = rows_of(rel.fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    return sum(expected.values())
