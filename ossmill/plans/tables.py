"""Table maintenance: bronze snapshots, compaction and the run log."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.config import as_of_date
from ossmill.plans.landing import LANDING, MERGED, unfinished_landings
from ossmill.plans.layers import Workspace
from ossmill.sources import jdbc

# How each source table is split when read: (kind, column, count).
SNAPSHOT_SPLITS = {
    "network_elements": ("range", "region_id", 100),
    "circuits": ("bucket", "circuit_id", 100),
    "services": ("bucket", "service_id", 50),
    "customers": ("bucket", "customer_id", 50),
    "trouble_tickets": ("bucket", "ticket_id", 50),
}

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)


def split_read(table: DataFrame, name: str) -> DataFrame:
    kind, column, count = SNAPSHOT_SPLITS[name]
    if kind == "range":
        return jdbc.read_ranges(table, column, count)
    return jdbc.read_buckets(table, column, count)


def bronze_snapshot(ws: Workspace, sources: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Land each source as bronze.oss_<name> stamped with the as-of date,
    partitioned by ingestion_date and replacing the previous snapshot.
    Row counts are taken during the writes."""
    day = as_of_date(as_of)
    rows = []
    for name, df in sources.items():
        obs = Observation(f"snapshot_{name}")
        landed = df.withColumn("ingestion_date", F.lit(day)).observe(obs, F.count(F.lit(1)).alias("rows"))
        ws.overwrite(landed, f"bronze.oss_{name}", ["ingestion_date"])
        rows.append((name, int(obs.get["rows"]), day))
    return ws.spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def compact_table(ws: Workspace, name: str, partition_col: str, target_bytes: int = 1 << 30) -> DataFrame:
    """Rewrite a partitioned table's files toward ``target_bytes`` each.

    Files per partition = ceil(bytes / target), never more than the
    partition has now. Rows are spread over that many writers per partition
    by a hash of the whole row (deterministic, so a retried task writes the
    same rows). The result is staged as a new version, checked against the
    old per-partition row counts, then swapped in. Batches that a stream has
    landed are merged; one that it stopped in is left for it to write again.
    """
    spark = ws.spark
    table = ws.table(name)
    parts = [partition_col]
    if LANDING in table.columns:
        parts.append(LANDING)
        table = table.where(~F.col(LANDING).isin(unfinished_landings(ws)))
    files = table.select(partition_col, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b")).distinct()
    layout = files.groupBy(partition_col).agg(F.count(F.lit(1)).alias("files"), F.sum("b").alias("bytes"))
    plan = layout.select(
        F.col(partition_col).alias("__partition"),
        F.least(F.col("files"), F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes)))).alias("__n"),
    )
    before = table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
    total = plan.agg(F.sum("__n").alias("n")).first()["n"] or 1
    cols = table.columns
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("__n"))
    spread = table.join(plan, F.col(partition_col).eqNullSafe(F.col("__partition"))).withColumn("__salt", salt)
    if LANDING in cols:
        spread = spread.withColumn(LANDING, F.lit(MERGED))
    rewritten = spread.repartition(int(total), partition_col, "__salt").drop("__n", "__salt", "__partition")
    location = os.path.join(ws.table_root(name), f"v-{uuid.uuid4().hex[:12]}")
    rewritten.write.mode("overwrite").partitionBy(*parts).parquet(location)
    after = spark.read.schema(table.schema).parquet(location).groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
    same = F.col(f"a.{partition_col}").eqNullSafe(F.col(f"b.{partition_col}"))
    mismatch = before.alias("a").join(after.alias("b"), same, "full_outer").where(
        ~F.col("a.row_count").eqNullSafe(F.col("b.row_count"))
    )
    if not mismatch.isEmpty():
        raise RuntimeError(f"compaction of {name} changed row counts; the old version stays in place")
    ws.register(name, location, parts)
    return ws.table(name).groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_start", T.StringType()),
        T.StructField("job_end", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def log_run(ws: Workspace, start: dt.datetime, end: dt.datetime, error: str | None, table: str = "metrics.job_executions") -> DataFrame:
    """Append one run-log row with a fixed schema and return it."""
    row = (
        start.isoformat(),
        end.isoformat(),
        (end - start).total_seconds(),
        "SUCCESS" if error is None else "FAILURE",
        error,
    )
    df = ws.spark.createDataFrame([row], RUN_LOG_SCHEMA)
    ws.append(df, table)
    return df
