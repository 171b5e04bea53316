import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["booking_feed", "stage_files", "passenger_log", "statement_history",
                "role_grants"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in res.fetchall())


def assert_same(df, data_dir: str, sql: str):
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3],
                             list((expected - got).items())[:3])
