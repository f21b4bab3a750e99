"""Export jobs: CRM upsert and sync status, CMDB delivery, BI extracts, and
the bronze snapshot, JDBC split reads and compaction jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ossmill.jobs.alarms import land_from
from ossmill.jobs.customers import insights_frame, with_sync_columns
from ossmill.jobs.network import bronze_alarm_rows, metrics_frame
from ossmill.operators import network as net
from ossmill.plans import exports as ex
from ossmill.plans import tables as tbl
from ossmill.plans.layers import Workspace
from ossmill.plans.transport import OutboxTransport
from ossmill.sources import jdbc
from ossmill.sources.tables import Sources, stream_place

log = logging.getLogger(__name__)


def stage_crm_export(ws: Workspace, insights: DataFrame, as_of=None) -> DataFrame:
    """Stage the export rows (gold.crm_export) and report how many there are."""
    obs = Observation("crm_export")
    rows = ex.crm_export_rows(insights, as_of).observe(obs, F.count(F.lit(1)).alias("rows"))
    staged = ws.overwrite(rows, "gold.crm_export")
    log.info("CRM export: %d rows staged", obs.get["rows"])
    return staged


def crm_export(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Upsert insights into the CRM account table and mark exported customers synced."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="crm_export")
    ws.overwrite(with_sync_columns(insights_frame(src, as_of)), "gold.customer_insights")
    ws.overwrite(src.crm_accounts, "bronze.crm_accounts")
    staged = stage_crm_export(ws, ws.table("gold.customer_insights"), as_of)
    merged = ex.crm_merge(ws.table("bronze.crm_accounts"), staged)
    out = ws.overwrite(merged, "bronze.crm_accounts")
    synced = ex.mark_synced(ws.table("gold.customer_insights"), staged.select(F.col(ex.CRM_KEY).alias("customer_id")), as_of)
    ws.overwrite(synced, "gold.customer_insights")
    return out.select(*ex.CRM_COLUMNS)


def crm_sync_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rewrite gold.customer_insights (staging and swap) with the sync marks."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="crm_sync_status")
    ws.overwrite(with_sync_columns(insights_frame(src, as_of)), "gold.customer_insights")
    staged = stage_crm_export(ws, ws.table("gold.customer_insights"), as_of)
    synced = ex.mark_synced(ws.table("gold.customer_insights"), staged.select(F.col(ex.CRM_KEY).alias("customer_id")), as_of)
    return ws.overwrite(synced, "gold.customer_insights").select("customer_id", "sync_status", "sync_date")


def crm_sync_diff(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    src = Sources(spark, data_dir)
    return ex.crm_sync_diff(src.crm_accounts, ex.crm_export_rows(insights_frame(src, as_of), as_of))


def cmdb_export(spark: SparkSession, data_dir: str, as_of=None, transport=None) -> DataFrame:
    """Send every element's metrics to the CMDB; receipts to gold.cmdb_receipts.

    Without a transport the records go to the address that is set, or else to an outbox folder of the run.
    """
    ws = Workspace(spark, label="cmdb_export")
    url, user, password = ex.cmdb_settings(spark)
    send = transport or ex.cmdb_transport(ws)
    records = ex.cmdb_payload(metrics_frame(Sources(spark, data_dir), as_of), as_of)
    return ex.deliver(ws, ex.post_records(records, url, user, password, send))


def cmdb_export_limited(spark: SparkSession, data_dir: str, n: int = 1000, as_of=None, transport=None) -> DataFrame:
    """Send a trial batch: the ``n`` elements with the smallest ids."""
    ws = Workspace(spark, label="cmdb_export_limited")
    url, user, password = ex.cmdb_settings(spark)
    send = transport or ex.cmdb_transport(ws)
    records = ex.first_by_key(ex.cmdb_payload(metrics_frame(Sources(spark, data_dir), as_of), as_of), "cmdb_id", n)
    return ex.deliver(ws, ex.post_records(records, url, user, password, send))


def cmdb_retry_failed(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deliver while the outbox is closed (every record fails), then resend the
    failed records once it is open and update their receipts."""
    ws = Workspace(spark, label="cmdb_retry_failed")
    url, user, password = ex.cmdb_settings(spark)
    records = ex.cmdb_payload(metrics_frame(Sources(spark, data_dir), as_of), as_of)
    closed = OutboxTransport(ws.path("cmdb_outbox"), closed=True)
    ex.deliver(ws, ex.post_records(records, url, user, password, closed, retries=1, backoff=0))
    return ex.retry_failed(ws, "gold.cmdb_receipts", url, user, password, OutboxTransport(ws.path("cmdb_outbox")))


def bi_extracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the three gold datasets as extract file sets with their row counts."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="bi_extracts")
    gold = {
        "network_performance": ws.overwrite(metrics_frame(src, as_of), "gold.network_performance_metrics"),
        "customer_insights": ws.overwrite(with_sync_columns(insights_frame(src, as_of)), "gold.customer_insights"),
        "operational_metrics": ws.overwrite(
            net.operational_metrics(bronze_alarm_rows(src), src.network_elements), "gold.operational_metrics"
        ),
    }
    return ex.write_extracts(spark, ws.path("extracts"), gold)


def bronze_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Snapshot the five source tables into bronze, each read as split reads."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="bronze_snapshot")
    sources = {name: tbl.split_read(getattr(src, name), name) for name in tbl.SNAPSHOT_SPLITS}
    return tbl.bronze_snapshot(ws, sources, as_of)


def jdbc_range_scan(spark: SparkSession, data_dir: str, partitions: int = 100) -> DataFrame:
    """Network elements read in ``partitions`` region_id ranges with measured bounds."""
    return jdbc.read_ranges(Sources(spark, data_dir).network_elements, "region_id", partitions)


def jdbc_modulo_scan(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """Circuits read in ``buckets`` circuit_id buckets."""
    return jdbc.read_buckets(Sources(spark, data_dir).circuits, "circuit_id", buckets)


def compact_table(spark: SparkSession, data_dir: str, target_bytes: int = 1 << 30) -> DataFrame:
    """Land bronze alarms, then compact bronze.network_events toward ``target_bytes`` files."""
    ws = Workspace(spark, label="compact_table")
    land_from(spark, *stream_place(spark, data_dir, "alarm_messages"), ws, ws.checkpoint("compact_landing"))
    return tbl.compact_table(ws, "bronze.network_events", "ingestion_date", target_bytes)


def full_refresh_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the whole chain in order and return its run-log row."""
    from ossmill.plans.refresh import run_full_refresh

    return run_full_refresh(spark, data_dir, as_of=as_of)
