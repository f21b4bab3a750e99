"""Order-free comparison of Spark results with DuckDB results."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    rows = df.select(*cols).collect()
    names = df.columns
    return names, Counter(tuple(_norm(r[i]) for i in range(len(names))) for r in rows)


def duck_rows(con, sql: str, names: list[str]) -> Counter:
    cur = con.execute(sql)
    got = [d[0] for d in cur.description]
    idx = [got.index(n) for n in names]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same(df: DataFrame, con, sql: str) -> None:
    names, left = spark_rows(df)
    cur = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    duck_names = [d[0] for d in cur.description]
    assert sorted(duck_names) == sorted(names), (names, duck_names)
    right = duck_rows(con, sql, names)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. spark {list(only_spark)[:3]} duck {list(only_duck)[:3]}"
    )
