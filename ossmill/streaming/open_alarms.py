"""The list of open alarms, kept current from the alarm stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ossmill.operators.alarms import bronze_alarms
from ossmill.plans.layers import Workspace
from ossmill.plans.merge import replace_partitions, touched_partitions
from ossmill.streaming.alarms import LANDING_TRIGGER, _finish, _trigger

#: From the most severe on.
SEVERITIES = ("CRITICAL", "MAJOR", "MINOR", "WARNING")
CLEARED = "CLEARED"
GROUP = ("equipment_id", "alarm_type")
OPEN_COLUMNS = (*GROUP, "severity", "raised_at", "last_alarm_at", "alarms")

ALARMS_TABLE = "silver.uncleared_alarms"
GROUPS_TABLE = "gold.alarm_groups"
OPEN_VIEW = "gold.open_alarms"

_KEY = "equipment_id string, alarm_type string"
_ALARMS = f"{_KEY}, alarm_id string, severity string, timestamp timestamp, bucket int"
_GROUPS = f"{_KEY}, severity string, raised_at timestamp, last_alarm_at timestamp, alarms long, bucket int"


def uncleared(alarms: DataFrame) -> DataFrame:
    """The alarms after their group's last clearing, each once, and that clearing.

    This is all that later alarms and clearings can still change: applied to
    its own result and more alarms, it gives what it gives for all of them at
    once, in any order and with repeats.
    """
    is_clearing = F.col("severity").eqNullSafe(CLEARED)
    last = alarms.where(is_clearing).groupBy(*GROUP, "bucket").agg(F.max("timestamp").alias("cleared_at"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"c.{c}")) for c in GROUP]
    later = alarms.where(~is_clearing).alias("a").join(last.alias("c"), same, "left").where("c.cleared_at IS NULL OR a.timestamp > c.cleared_at")
    clearings = last.select(*GROUP, F.lit(None).cast("string").alias("alarm_id"), F.lit(CLEARED).alias("severity"), F.col("cleared_at").alias("timestamp"), "bucket")
    return later.select("a.*").distinct().unionByName(clearings)


def alarm_groups(alarms: DataFrame) -> DataFrame:
    """One row per equipment and alarm type; ``raised_at`` is NULL where nothing is open."""
    is_open = ~F.col("severity").eqNullSafe(CLEARED)
    levels = F.array(*map(F.lit, SEVERITIES))
    level = F.nullif(F.array_position(levels, F.col("severity")), F.lit(0))
    return alarms.groupBy(*GROUP, "bucket").agg(
        F.min(level).cast("int").alias("level"),
        F.min(F.when(is_open, F.col("timestamp"))).alias("raised_at"),
        F.max(F.when(is_open, F.col("timestamp"))).alias("last_alarm_at"),
        F.count_distinct(F.when(is_open, F.col("alarm_id"))).alias("alarms"),
    ).select(*GROUP, F.get(levels, F.col("level") - 1).alias("severity"), "raised_at", "last_alarm_at", "alarms", "bucket")


def _create(ws: Workspace, name: str, columns: str) -> None:
    if ws.location(name) is None:
        empty = ws.spark.createDataFrame([], columns)
        ws.keep_schema(name, empty.schema)
        ws.overwrite(empty, name, ["bucket"])


def open_alarm_stream(
    messages: DataFrame,
    ws: Workspace,
    buckets: int = 16,
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Keep the view ``gold.open_alarms`` current: one row per equipment and alarm type with open alarms.

    An alarm is open unless its group has a clearing at the same time or
    later, whichever arrives first. A batch rewrites the hash buckets of the
    groups that it brings; set ``buckets``, once per workspace, so that a
    bucket's open alarms are a few files. A batch that the stream sends again
    after a stop changes nothing. Alarms without equipment or time are left out.
    """
    _create(ws, ALARMS_TABLE, _ALARMS)
    _create(ws, GROUPS_TABLE, _GROUPS)
    ws.create_view(OPEN_VIEW, f"SELECT {', '.join(OPEN_COLUMNS)} FROM {GROUPS_TABLE} WHERE raised_at IS NOT NULL")
    bucket = F.pmod(F.xxhash64(*GROUP), F.lit(buckets)).cast("int")
    alarms = bronze_alarms(messages).where("equipment_id IS NOT NULL AND timestamp IS NOT NULL")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            known = touched_partitions(ws.table(ALARMS_TABLE), batch, "bucket")
            # Few files per bucket, and a large bucket in several tasks.
            replace_partitions(ws, ALARMS_TABLE, uncleared(known.unionByName(batch)).hint("rebalance", "bucket"), "bucket")
            held = touched_partitions(ws.table(ALARMS_TABLE), batch, "bucket")
            replace_partitions(ws, GROUPS_TABLE, alarm_groups(held).hint("rebalance", "bucket"), "bucket")
        batch.unpersist()

    writer = alarms.select(*GROUP, "alarm_id", "severity", "timestamp", bucket.alias("bucket")).writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint or ws.checkpoint(OPEN_VIEW))
    return _finish(_trigger(writer, available_now, processing_time).start(), available_now)


def open_alarms(ws: Workspace) -> DataFrame:
    """The open alarms of a workspace, as the view shows them."""
    return ws.table(GROUPS_TABLE).where("raised_at IS NOT NULL").select(*OPEN_COLUMNS)
