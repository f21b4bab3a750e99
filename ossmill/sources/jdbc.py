"""Parallel reads of database tables, split so every row arrives exactly once.

A split is a list of SQL predicates, one per read task. Range splits on a
column use bounds measured from the source; the first range also takes
NULLs and everything below the lower bound and the last everything above the
upper bound, so bounds only shape the splits, never filter. Bucket splits
use ``ABS(MOD(key, n)) = i`` with NULL keys in bucket 0, so negative and
NULL keys are kept. The same predicate lists drive ``spark.read.jdbc`` (one
query per predicate) and, for tables already in files, ``read_split`` (one
scan, rows tagged with their split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_cuts(lower: int, upper: int, partitions: int) -> list[int]:
    """Inner boundaries of ``partitions`` contiguous ranges over [lower, upper]."""
    if partitions < 1:
        raise ValueError("partitions must be >= 1")
    if lower is None or upper is None or partitions == 1 or upper <= lower:
        return []
    span = upper - lower
    return sorted({lower + (span * i) // partitions for i in range(1, partitions)} - {lower})


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """Contiguous ranges over [lower, upper] that together cover every value and NULL."""
    cuts = range_cuts(lower, upper, partitions)
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def range_index(column: str, cuts: list[int]) -> F.Column:
    """Index of the range predicate a value satisfies: the number of cuts at or
    below it (NULL in range 0)."""
    if not cuts:
        return F.lit(0)
    v = F.col(column)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= v))


def bucket_index(key: str, buckets: int) -> F.Column:
    """Index of the bucket predicate a key satisfies (NULL in bucket 0)."""
    return F.coalesce(F.abs(F.col(key) % F.lit(buckets)), F.lit(0)).cast("int")


def bucket_predicates(key: str, buckets: int) -> list[str]:
    """One predicate per key bucket ``ABS(MOD(key, n))``; NULL keys in bucket 0."""
    preds = [f"ABS(MOD({key}, {buckets})) = {i}" for i in range(buckets)]
    preds[0] += f" OR {key} IS NULL"
    return preds


def measured_bounds_jdbc(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """MIN and MAX of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first().asDict()
    # Databases differ in the case they report column names in.
    by_name = {k.lower(): v for k, v in row.items()}
    return by_name["lo"], by_name["hi"]


def read_jdbc_ranges(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, properties: dict
) -> DataFrame:
    lo, hi = measured_bounds_jdbc(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, partitions), properties=properties)


def read_jdbc_buckets(
    spark: SparkSession, url: str, table: str, key: str, buckets: int, properties: dict
) -> DataFrame:
    return spark.read.jdbc(url, table, predicates=bucket_predicates(key, buckets), properties=properties)


def measured_bounds(df: DataFrame, column: str) -> tuple:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def _by_split(table: DataFrame, index: F.Column, splits: int) -> DataFrame:
    """Partition rows by split index so every split is read whole by one
    task, as the JDBC source reads one query per task; as many partitions
    as splits, up to the session's shuffle partition count."""
    cols = table.columns
    limit = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(splits, limit))
    return table.withColumn("__split", index).repartition(parts, "__split").select(*cols)


def read_split(table: DataFrame, predicates: list[str]) -> DataFrame:
    """Apply any predicate split to a table already in files, in one scan.

    Each row is tagged with the first predicate it satisfies. A row no
    predicate matches gets a split of its own instead of being lost.
    """
    tag = F.lit(len(predicates))
    for i in reversed(range(len(predicates))):
        tag = F.when(F.coalesce(F.expr(predicates[i]), F.lit(False)), F.lit(i)).otherwise(tag)
    return _by_split(table, tag, len(predicates) + 1)


def read_ranges(table: DataFrame, column: str, partitions: int) -> DataFrame:
    """The range split of ``range_predicates`` over a table in files."""
    lo, hi = measured_bounds(table, column)
    cuts = range_cuts(lo, hi, partitions)
    return _by_split(table, range_index(column, cuts), len(cuts) + 1)


def read_buckets(table: DataFrame, key: str, buckets: int) -> DataFrame:
    """The bucket split of ``bucket_predicates`` over a table in files."""
    return _by_split(table, bucket_index(key, buckets), buckets)
