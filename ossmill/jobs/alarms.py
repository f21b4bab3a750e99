"""Alarm jobs: stream landing, dedup, delays, quarantine, gaps, windows and
the continuous alarm consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS
from ossmill.jobs.network import bronze_alarm_rows, inventory_frame
from ossmill.operators import alarms as alarm_ops
from ossmill.operators import network as net
from ossmill.plans.layers import Workspace
from ossmill.sources.tables import Sources, spread, stream_place
from ossmill.sources.xml_feed import XML_ALARM_COLUMNS, parse_xml_alarms
from ossmill.streaming import alarms as streams
from ossmill.streaming import open_alarms as open_list

MESSAGES = "alarm_messages"


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.message_stream(spark, *stream_place(spark, data_dir, MESSAGES))


def land_from(spark: SparkSession, folder: str, file_glob: str | None, ws: Workspace, checkpoint: str) -> DataFrame:
    """Drain the message files in ``folder`` into bronze.network_events."""
    streams.land_alarms(streams.message_stream(spark, folder, file_glob), ws, checkpoint=checkpoint)
    return ws.table("bronze.network_events").select(*BRONZE_ALARM_COLUMNS)


def bronze_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alarm messages into bronze.network_events (bounded run, drained)."""
    ws = Workspace(spark, label="bronze_alarms")
    return land_from(spark, *stream_place(spark, data_dir, MESSAGES), ws, ws.checkpoint("bronze_alarms"))


def alarm_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_ops.dedup_alarms(bronze_alarm_rows(Sources(spark, data_dir)))


def alarm_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup alarms while streaming into silver.network_events_dedup."""
    ws = Workspace(spark, label="alarm_dedup_stream")
    streams.dedup_alarm_stream(_message_stream(spark, data_dir), ws)
    return ws.table("silver.network_events_dedup").select(*BRONZE_ALARM_COLUMNS)


def alarm_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute event-time window counts kept current by a streaming aggregation."""
    ws = Workspace(spark, label="alarm_window_counts_stream")
    streams.window_count_stream(_message_stream(spark, data_dir), ws)
    return ws.table("gold.alarm_window_counts").select(
        "equipment_id", "window_start", "window_end", "alarms", "critical_alarms"
    )


def open_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operators' list of open alarms, kept by the alarm stream."""
    ws = Workspace(spark, label="open_alarms_stream")
    open_list.open_alarm_stream(_message_stream(spark, data_dir), ws)
    return open_list.open_alarms(ws)


def alarm_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, label="alarm_enrichment_stream")
    streams.enrichment_stream(_message_stream(spark, data_dir), Sources(spark, data_dir).network_elements, ws)
    return ws.table("silver.network_events_enriched").select(*net.ENRICHED_COLUMNS)


def element_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="element_health_stream")
    streams.element_health_stream(_message_stream(spark, data_dir), inventory_frame(src), src.network_elements, ws)
    return ws.table("gold.element_health").select(*streams.HEALTH_COLUMNS)


def late_alarms(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    return alarm_ops.late_alarms(bronze_alarm_rows(Sources(spark, data_dir)), threshold_seconds)


def ingest_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_ops.ingest_lag_stats(bronze_alarm_rows(Sources(spark, data_dir)))


def alarm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages: quarantined rows with a reason to
    bronze.network_events_quarantine, good rows to bronze.network_events."""
    ws = Workspace(spark, label="alarm_quarantine")
    classified = alarm_ops.classify_messages(spread(Sources(spark, data_dir).alarm_messages))
    ws.overwrite(alarm_ops.good_alarms(classified), "bronze.network_events", ["ingestion_date"])
    out = ws.overwrite(alarm_ops.quarantined(classified), "bronze.network_events_quarantine")
    return out.select(*alarm_ops.QUARANTINE_COLUMNS)


def alarm_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_ops.sequence_gaps(Sources(spark, data_dir).alarm_messages)


def xml_alarms_frame(src: Sources) -> DataFrame:
    return parse_xml_alarms(src.alarm_xml.select("file_name", "received_at", "xml_text"))


def xml_alarm_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy XML feed into bronze.network_events_xml."""
    ws = Workspace(spark, label="xml_alarm_ingest")
    out = ws.overwrite(xml_alarms_frame(Sources(spark, data_dir)), "bronze.network_events_xml")
    return out.select(*XML_ALARM_COLUMNS)


def alarm_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    xml = xml_alarms_frame(src).where(F.col("is_alarm"))
    return alarm_ops.alarm_feed_union(bronze_alarm_rows(src), xml)


def alarm_time_window(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    return alarm_ops.alarm_time_window(bronze_alarm_rows(Sources(spark, data_dir)), window_hours)


def alarm_bursts(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return alarm_ops.alarm_bursts(bronze_alarm_rows(Sources(spark, data_dir)), gap_minutes)


def alarm_clear_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each raised alarm to the next CLEARED alarm of its equipment and type.

    A redelivered alarm counts once, with its earliest delivery.
    """
    return alarm_ops.alarm_clear_times(alarm_dedup(spark, data_dir))


def element_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time to clear per element and month, from the clear times."""
    return alarm_ops.element_mttr(alarm_clear_times(spark, data_dir))
