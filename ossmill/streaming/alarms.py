"""Alarm streams.

The message source is a file stream of message records (``bus_partition``,
``sequence_number``, ``enqueued_time``, ``partition_key``, ``body``); where a
Kafka connector is installed, ``kafka_alarm_source`` maps a topic to the same
columns. Every query is checkpointed, so a restart resumes from saved offsets
and appends nothing twice. Bounded runs use ``availableNow`` and are awaited.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ossmill.functions import rules
from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS
from ossmill.functions.timecols import utc_date
from ossmill.operators import alarms as alarm_ops
from ossmill.operators import network as net
from ossmill.plans.landing import LANDING, StreamBatch, create_table, stream_id
from ossmill.plans.layers import Workspace
from ossmill.plans.merge import upsert
from ossmill.sources import shared_files

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("bus_partition", T.IntegerType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

LANDING_TRIGGER = "5 minutes"


def message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming frame of alarm message records from Parquet files in ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_alarm_source(spark: SparkSession, servers: str, topic: str, group: str) -> DataFrame:
    """Alarm messages from a Kafka topic, mapped to the message record columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group)
        .load()
    )
    return raw.select(
        F.col("partition").alias("bus_partition"),
        F.col("offset").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").alias("body"),
    )


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def land_alarms(
    messages: DataFrame,
    ws: Workspace,
    table: str = "bronze.network_events",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Append parsed alarms to ``table`` partitioned by ingestion_date.

    With ``available_now`` the run drains the input, is awaited and the table
    is registered; otherwise the running query is returned. Later runs on the
    same checkpoint land new messages only, in the table's current version.
    """
    checkpoint = checkpoint or ws.checkpoint(table)
    alarms = alarm_ops.bronze_alarms(messages)
    create_table(ws, table, alarms.schema, ["ingestion_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        landing = StreamBatch(ws, stream_id(ws, checkpoint), batch_id)
        if not landing.landed:
            landing.write(batch, table, ["ingestion_date"])
            landing.finish()

    writer = alarms.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = _finish(_trigger(writer, available_now, processing_time).start(), available_now)
    if available_now:
        ws.register(table, ws.location(table), ["ingestion_date", LANDING])
    return query


def dedup_alarm_stream(
    messages: DataFrame,
    ws: Workspace,
    table: str = "silver.network_events_dedup",
    retention: str = "4 days",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Keep each alarm_id once, with the fields of its earliest-enqueued delivery.

    A delivery that is enqueued before the one kept so far takes its place,
    whichever batch brings it. The table is its own state: it is partitioned
    by the day on which an alarm's first delivery landed (``first_landed``)
    and by batch, and a batch looks up its ids within ``retention`` of its own
    days only. New alarms are added; of the rest, only the partitions whose
    row is replaced are rewritten.
    """
    checkpoint = checkpoint or ws.checkpoint(table)
    spark, span = ws.spark, _interval_days(retention)
    parsed = alarm_ops.bronze_alarms(messages)
    create_table(ws, table, T.StructType([*parsed.schema.fields, T.StructField("first_landed", T.DateType())]), ["first_landed"])

    def write(batch: DataFrame, batch_id: int) -> None:
        landing = StreamBatch(ws, stream_id(ws, checkpoint), batch_id)
        if landing.landed:
            return
        best = alarm_ops.dedup_alarms(batch.select(*BRONZE_ALARM_COLUMNS)).drop("deliveries")
        days = batch.agg(F.min("ingestion_date").alias("first"), F.max("ingestion_date").alias("last")).first()
        if days["first"] is None:
            landing.finish()
            return
        kept = ws.table(table).where(
            F.col("first_landed").between(F.lit(days["first"] - span), F.lit(days["last"] + span)) & (F.col(LANDING) != landing.key))
        seen = kept.where(F.col("alarm_id").isNotNull()).select(
            "alarm_id", F.struct(F.col("ingestion_time").alias("time"), F.col("first_landed").alias("day"), F.col(LANDING).alias("landing")).alias("seen"))
        stage = os.path.join(ws.table_root(table), "_stages", uuid.uuid4().hex[:12])
        best.join(seen, "alarm_id", "left").write.parquet(stage)
        matched = spark.read.parquet(stage)
        landing.write(matched.where("seen IS NULL").select(*BRONZE_ALARM_COLUMNS, F.col("ingestion_date").alias("first_landed")), table, ["first_landed"])
        earlier = matched.where("ingestion_time < seen.time")
        if not earlier.isEmpty():
            updates = earlier.select(*BRONZE_ALARM_COLUMNS, F.col("seen.day").alias("first_landed"), F.col("seen.landing").alias(LANDING))
            parts = ["first_landed", LANDING]
            held = kept.join(updates.select(*parts).distinct(), parts, "left_semi")
            _replace_rows(ws, table, held.join(updates.select("alarm_id"), "alarm_id", "left_anti").unionByName(updates), parts)
        landing.finish()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = _finish(_trigger(writer, available_now, processing_time).start(), available_now)
    if available_now:
        ws.register(table, ws.location(table), ["first_landed", LANDING])
    return query


def _replace_rows(ws: Workspace, table: str, rows: DataFrame, parts: list[str]) -> None:
    """Put ``rows``, computed from the table itself, in place of the partitions that they name."""
    stage = os.path.join(ws.table_root(table), "_stages", uuid.uuid4().hex[:12])
    rows.write.parquet(stage)
    ws.spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(ws.location(table))


def _interval_days(text: str) -> dt.timedelta:
    number, unit = text.split()
    days = {"day": 1, "days": 1, "hour": 1 / 24, "hours": 1 / 24}[unit.lower()]
    return dt.timedelta(days=math.ceil(float(number) * days))


def _has_batches(spark: SparkSession, root: str) -> bool:
    return any(name.startswith("batch=") for name in shared_files.folder_names(spark, root))


def window_count_stream(
    messages: DataFrame,
    ws: Workspace,
    table: str = "gold.alarm_window_counts",
    window: str = "5 minutes",
    lateness: str = "4 days",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Alarms per equipment in aligned event-time windows.

    A watermark of ``lateness`` on the alarm time bounds the aggregation
    state. The query runs in update mode and each batch upserts the changed
    windows into ``table`` by (equipment_id, window_start), touching only the
    dates it changed, so final counts equal the batch grouping and a replay
    rewrites the same values.
    """
    alarms = alarm_ops.bronze_alarms(messages).where(
        F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    counts = (
        alarms.withWatermark("timestamp", lateness)
        .groupBy("equipment_id", F.window("timestamp", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("alarms"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"),
        )
        .select(
            "equipment_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "alarms",
            "critical_alarms",
        )
    )

    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("window_date", utc_date(F.col("window_start")))

    if ws.location(table) is None:
        empty = dated(ws.spark.createDataFrame([], counts.schema))
        ws.keep_schema(table, empty.schema)
        ws.overwrite(empty, table, ["window_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = dated(batch)
        upsert(ws, table, rows, ["equipment_id", "window_start"], "window_date")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint or ws.checkpoint(table))
    )
    return _finish(_trigger(writer, available_now, processing_time).start(), available_now)


def enrichment_stream(
    messages: DataFrame,
    elements: DataFrame,
    ws: Workspace,
    table: str = "silver.network_events_enriched",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Enrich alarms as they land: each micro-batch is joined to the static
    element table.

    The join runs inside ``foreachBatch``, where the batch is an ordinary
    DataFrame, so hot equipment ids are salted and adaptive execution
    applies. Each batch writes its rows under its batch id and a replayed
    batch replaces them, so the table gets every batch exactly once.
    """
    out_root = os.path.join(ws.table_root(table), "batches")

    def write(batch: DataFrame, batch_id: int) -> None:
        alarms = batch.select(*BRONZE_ALARM_COLUMNS)
        stage = os.path.join(out_root, f"batch={batch_id}")
        net.network_events_enriched(alarms, elements).write.mode("overwrite").parquet(stage)

    parsed = alarm_ops.bronze_alarms(messages)
    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or ws.checkpoint(table))
    query = _finish(_trigger(writer, available_now, processing_time).start(), available_now)
    if available_now and _has_batches(ws.spark, out_root):
        ws.register(table, out_root, ["batch"])
    return query


HEALTH_COLUMNS = ("element_id", "alarm_count", "critical_alarms", "network_health_score")
# Hash buckets of the running health table; raise with the element count.
HEALTH_BUCKETS = 16


def _health_bucket(element_id) -> F.Column:
    return F.pmod(F.xxhash64(element_id), F.lit(HEALTH_BUCKETS)).cast("int")


def element_health_stream(
    messages: DataFrame,
    inventory: DataFrame,
    elements: DataFrame,
    ws: Workspace,
    table: str = "gold.element_health",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Running alarm counts and health score per inventory element.

    A streaming aggregation per equipment keeps the running counts in state
    (one entry per equipment); each batch upserts the changed elements'
    scores into the hash buckets of element_id they fall in. The table
    starts with every inventory element at 0, 0, 100.
    Counts are scaled by the element's row count in ``elements``, as
    enrichment repeats alarms per element row.
    """
    if ws.location(table) is None:
        seed = inventory.select(
            "element_id",
            F.lit(0).cast("long").alias("alarm_count"),
            F.lit(0).cast("long").alias("critical_alarms"),
            F.lit(100).cast("int").alias("network_health_score"),
        ).withColumn("_bucket", _health_bucket(F.col("element_id")))
        ws.overwrite(seed, table, ["_bucket"])
    known = inventory.select("element_id").join(
        net.element_multiplicity(elements).withColumnRenamed("equipment_id", "element_id"), "element_id"
    )
    running = (
        alarm_ops.bronze_alarms(messages)
        .where(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(
            F.count("alarm_id").alias("alarm_count"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = batch.withColumnRenamed("equipment_id", "element_id").join(known, "element_id")
        k = F.col("element_rows")
        rows = scored.select(
            "element_id",
            (F.col("alarm_count") * k).cast("long").alias("alarm_count"),
            (F.col("critical_alarms") * k).cast("long").alias("critical_alarms"),
        ).withColumn(
            "network_health_score", rules.network_health_score(F.col("critical_alarms"), F.col("alarm_count"))
        ).withColumn("_bucket", _health_bucket(F.col("element_id")))
        upsert(ws, table, rows, ["element_id"], "_bucket")

    writer = (
        running.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint or ws.checkpoint(table))
    )
    return _finish(_trigger(writer, available_now, processing_time).start(), available_now)
