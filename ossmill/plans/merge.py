"""Upserts into Parquet layer tables.

Parquet has no MERGE, so an upsert is: read the target's touched partitions,
drop rows whose key is in the update set, add the updates, then replace only
those partitions (dynamic partition overwrite), once all of their new files
are written. Unpartitioned targets are rewritten whole into a new version and
swapped in.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.plans.layers import Workspace


def _key_match(keys: Sequence[str]):
    return [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]


def replace_keys(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``existing`` minus rows whose key appears in ``updates``, plus ``updates``."""
    cond = None
    for c in _key_match(keys):
        cond = c if cond is None else cond & c
    kept = existing.alias("l").join(updates.select(*keys).distinct().alias("r"), cond, "left_anti")
    return kept.select(*existing.columns).unionByName(updates.select(*existing.columns))


def touched_partitions(table: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` in the partitions that ``touched`` names.

    The few partition values become a plain filter, so Spark lists and reads
    no other partition.
    """
    values = [r[0] for r in touched.select(column).distinct().collect()]
    named = F.col(column).isin([v for v in values if v is not None])
    return table.where(named | F.col(column).isNull() if None in values else named)


def replace_partitions(ws: Workspace, name: str, rows: DataFrame, partition_col: str) -> None:
    """Replace the partitions of table ``name`` that ``rows`` touch with ``rows``
    (created when absent). ``rows`` may be computed from the table itself: a
    dynamic overwrite swaps partitions in only after all rows are written."""
    spark = ws.spark
    location = ws.location(name)
    if location is None:
        if not rows.isEmpty():
            ws.overwrite(rows, name, [partition_col])
        return
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(location)
    )
    spark.catalog.refreshTable(name)
    spark.catalog.recoverPartitions(name)


def upsert(
    ws: Workspace,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
) -> None:
    """Upsert ``updates`` into table ``name`` by ``keys`` (created when absent)."""
    spark = ws.spark
    stage = os.path.join(ws.table_root(name), f"stage-{uuid.uuid4().hex[:12]}")
    updates.write.mode("overwrite").parquet(stage)
    staged_updates = spark.read.schema(updates.schema).parquet(stage)
    if staged_updates.isEmpty():
        return
    location = ws.location(name)
    if location is None:
        ws.overwrite(staged_updates, name, [partition_col] if partition_col else ())
        return
    current = ws.table(name)
    if partition_col is None:
        ws.overwrite(replace_keys(current, staged_updates, keys), name)
        return
    existing = touched_partitions(current, staged_updates, partition_col)
    replace_partitions(ws, name, replace_keys(existing, staged_updates, keys), partition_col)
