"""Inventory housekeeping jobs: device files, migration checks, data quality
and the circuit graph."""

from __future__ import annotations

import datetime as dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ossmill.jobs.network import bronze_alarm_rows, inventory_frame
from ossmill.operators import alarms as alarm_ops
from ossmill.operators import files as fops
from ossmill.operators import graph
from ossmill.operators import migration as mig
from ossmill.operators import quality
from ossmill.operators.compliance import config_compliance as compliance_rows
from ossmill.operators.incidents import incident_timeline as timeline_rows
from ossmill.operators.inventory import ELEMENT_COLUMNS
from ossmill.plans.layers import Workspace
from ossmill.sources.tables import Sources

log = logging.getLogger(__name__)

ENCRYPTION_KEY_CONF = "spark.ossmill.encryption.key"
CORE_PREFIX = "NE-CORE-"


def unstructured_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Land device backup files into bronze.device_files partitioned by ingestion_date."""
    ws = Workspace(spark, label="unstructured_ingest")
    landed = fops.land_files(Sources(spark, data_dir).device_files, as_of)
    return ws.overwrite(landed, "bronze.device_files", ["ingestion_date"]).select(*fops.FILE_COLUMNS)


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fops.config_change_log(Sources(spark, data_dir).device_files)


def config_compliance(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    """Lines that a device's current configuration lacks and at least ``percent`` of its type's devices have."""
    src = Sources(spark, data_dir)
    return compliance_rows(src.device_files, inventory_frame(src), percent)


def incident_timeline(
    spark: SparkSession, data_dir: str, region_id: int | None = None, first_date: dt.date | None = None, last_date: dt.date | None = None
) -> DataFrame:
    """Alarms, tickets and configuration changes of the inventory's elements, optionally of one region or between two dates."""
    src = Sources(spark, data_dir)
    alarms, changes = alarm_ops.dedup_alarms(bronze_alarm_rows(src)), fops.config_change_log(src.device_files)
    return timeline_rows(inventory_frame(src), alarms, src.trouble_tickets, changes, region_id, first_date, last_date)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return fops.duplicate_files(Sources(spark, data_dir).device_files)


def _prior(src: Sources) -> DataFrame:
    return src.elements_prior.select(*ELEMENT_COLUMNS)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return mig.reconcile_tables(src.network_elements.select(*ELEMENT_COLUMNS), _prior(src), "region_id")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the element change set (silver.element_changes) for the live copy."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="snapshot_diff")
    changes = mig.snapshot_diff(_prior(src), src.network_elements.select(*ELEMENT_COLUMNS), "element_id")
    return ws.overwrite(changes, "silver.element_changes").select("element_id", "change")


def live_copy_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the day's element changes into the live copy (silver.elements_live)."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="live_copy_sync")
    current = src.network_elements.select(*ELEMENT_COLUMNS)
    ws.overwrite(_prior(src), "silver.elements_live")
    changes = mig.snapshot_diff(ws.table("silver.elements_live"), current, "element_id")
    synced = mig.apply_changes(ws.table("silver.elements_live"), current, changes, "element_id")
    return ws.overwrite(synced, "silver.elements_live").select(*ELEMENT_COLUMNS)


def encryption_key(spark: SparkSession) -> F.Column:
    """The column-encryption key from the session setting.

    When it is unset, a new key is made and put there, so that the caller can
    read it, keep it and decrypt with it later.
    """
    if not spark.conf.get(ENCRYPTION_KEY_CONF, None):
        log.warning("%s was not set; a new key is in that setting now, keep it to decrypt the contacts", ENCRYPTION_KEY_CONF)
        spark.conf.set(ENCRYPTION_KEY_CONF, secrets.token_hex(16))
    return F.lit(spark.conf.get(ENCRYPTION_KEY_CONF).encode("utf-8"))


def prepare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.prepare_columns(Sources(spark, data_dir).customers, encryption_key(spark))


def transfer_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.transfer_estimate(Sources(spark, data_dir).file_manifest)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    customers, elements = src.customers, src.network_elements
    alarms = bronze_alarm_rows(src)
    checks = [
        quality.reference_check("services.customer_id", src.services, "customer_id", customers, "customer_id"),
        quality.reference_check("trouble_tickets.customer_id", src.trouble_tickets, "customer_id", customers, "customer_id"),
        quality.reference_check("circuits.source_element_id", src.circuits, "source_element_id", elements, "element_id"),
        quality.reference_check("trouble_tickets.element_id", src.trouble_tickets, "element_id", elements, "element_id"),
        quality.reference_check("alarms.equipment_id", alarms, "equipment_id", elements, "element_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


PROFILED_TABLES = ("network_elements", "circuits", "customers", "services", "trouble_tickets", "crm_accounts")


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return quality.profile_tables({name: getattr(src, name) for name in PROFILED_TABLES})


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(Sources(spark, data_dir).circuits)


def hop_distance_from_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hop_distance(Sources(spark, data_dir).circuits, lambda c: c.startswith(CORE_PREFIX))


def circuit_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements that one other element's failure cuts off from the core, with that element."""
    return graph.single_points_of_failure(Sources(spark, data_dir).circuits, lambda c: c.startswith(CORE_PREFIX))


def migration_schedule(spark: SparkSession, data_dir: str, gbps: float = 1) -> DataFrame:
    """On which day each file of the manifest moves over one link of ``gbps``."""
    return mig.migration_schedule(Sources(spark, data_dir).file_manifest, gbps)
