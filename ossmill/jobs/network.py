"""Network jobs: inventory, enriched alarms, element metrics and rollups."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ossmill.config import new_run_dir
from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS
from ossmill.operators import alarms as alarm_ops
from ossmill.operators import inventory as inv
from ossmill.operators import network as net
from ossmill.operators import outages
from ossmill.plans.layers import Workspace
from ossmill.plans.restatements import restate_metrics
from ossmill.sources.tables import Sources, spread

RESTATED_COLUMNS = ("ingestion_date", "alarm_date", "region_id", "alarms_added", "alarms", "critical_alarms", "affected_elements")


def bronze_alarm_rows(src: Sources) -> DataFrame:
    """Bronze alarms as the landing stream parses them, read as a batch.

    The messages are parsed once and written under a fresh folder of the
    shared folder; every consumer then reads the parsed columns (with
    pruning and pushed-down filters) instead of parsing the bodies again in
    each branch of its plan.
    """
    spark = src.spark
    folder = os.path.join(new_run_dir(spark, "bronze-batch"), "alarms")
    alarm_ops.bronze_alarms(spread(src.alarm_messages)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*BRONZE_ALARM_COLUMNS)


def inventory_frame(src: Sources, as_of=None) -> DataFrame:
    return inv.network_inventory(src.network_elements, src.circuits, as_of)


def metrics_frame(src: Sources, as_of=None) -> DataFrame:
    return net.network_performance_metrics(inventory_frame(src, as_of), bronze_alarm_rows(src), src.network_elements)


def network_inventory(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write silver.network_inventory partitioned by region_id (all partitions replaced)."""
    ws = Workspace(spark, label="network_inventory")
    out = ws.overwrite(inventory_frame(Sources(spark, data_dir), as_of), "silver.network_inventory", ["region_id"])
    return out.select(*inv.INVENTORY_COLUMNS)


def region_inventory_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return inv.region_inventory_summary(inventory_frame(Sources(spark, data_dir), as_of))


def circuit_capacity_by_region(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    src = Sources(spark, data_dir)
    return inv.circuit_capacity_by_region(src.circuits, inventory_frame(src, as_of))


def network_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver.network_events_enriched."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="network_events_enriched")
    enriched = net.network_events_enriched(bronze_alarm_rows(src), src.network_elements)
    return ws.overwrite(enriched, "silver.network_events_enriched").select(*net.ENRICHED_COLUMNS)


def network_performance_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write gold.network_performance_metrics."""
    ws = Workspace(spark, label="network_performance_metrics")
    out = ws.overwrite(metrics_frame(Sources(spark, data_dir), as_of), "gold.network_performance_metrics")
    return out.select(*net.METRICS_COLUMNS)


def network_performance_dashboard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the metrics table and publish gold.network_performance_dashboard over it."""
    ws = Workspace(spark, label="network_performance_dashboard")
    ws.overwrite(metrics_frame(Sources(spark, data_dir), as_of), "gold.network_performance_metrics")
    # The view reads this run's version of the metrics, so a later re-point
    # of the catalog name by another run does not change what it shows.
    metrics = f"parquet.`{ws.location('gold.network_performance_metrics')}`"
    return ws.create_view("gold.network_performance_dashboard", net.DASHBOARD_VIEW_SQL.format(metrics=metrics))


def network_performance_dashboard_frame(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The dashboard rollup computed in memory, without writing tables."""
    return net.network_performance_dashboard(metrics_frame(Sources(spark, data_dir), as_of))


def operational_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold.operational_metrics."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="operational_metrics")
    out = ws.overwrite(net.operational_metrics(bronze_alarm_rows(src), src.network_elements), "gold.operational_metrics")
    return out.select("alarm_date", "region_id", "alarms", "critical_alarms", "affected_elements")


def top_noisy_elements(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return net.top_noisy_elements(metrics_frame(Sources(spark, data_dir)), k)


def alarm_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.alarm_category_pivot(bronze_alarm_rows(src), src.network_elements)


def alarm_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.alarm_value_quantiles(bronze_alarm_rows(src), src.network_elements)


def approx_alarmed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.approx_alarmed_elements(bronze_alarm_rows(src), src.network_elements)


def heavy_hitter_equipment(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return net.heavy_hitter_equipment(bronze_alarm_rows(Sources(spark, data_dir)), min_share)


def alarm_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.alarm_anomaly_scores(bronze_alarm_rows(src), src.network_elements)


def element_ticket_health(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.element_ticket_health(metrics_frame(src), src.trouble_tickets)


def ticket_alarm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return net.ticket_alarm_correlation(src.trouble_tickets, bronze_alarm_rows(src))


def element_availability(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Downtime and availability of every element in the last whole month."""
    src = Sources(spark, data_dir)
    return outages.element_availability(inventory_frame(src, as_of), bronze_alarm_rows(src), as_of)


def alarm_probable_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm with the linked element that alarmed first shortly before it."""
    src = Sources(spark, data_dir)
    return outages.alarm_probable_cause(bronze_alarm_rows(src), src.circuits)


def operational_metrics_restated(
    spark: SparkSession, data_dir: str, landing_date: dt.date | None = None, region_id: int | None = None, root: str | None = None
) -> DataFrame:
    """What each landing day's new and late alarms changed in the daily region metrics.

    With ``root``, the folder of lasting tables, a run for one ``landing_date`` counts that day's alarms only.
    """
    src = Sources(spark, data_dir)
    ws = Workspace(spark, root=root, label="operational_metrics_restated")
    return restate_metrics(ws, bronze_alarm_rows(src), src.network_elements, landing_date, region_id).select(*RESTATED_COLUMNS)
