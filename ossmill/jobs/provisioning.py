"""Provisioning jobs: line ingest, schema drift, service upserts and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ossmill.operators import services as svc
from ossmill.plans.layers import Workspace
from ossmill.sources import provisioning as prov
from ossmill.sources.tables import Sources, stream_place
from ossmill.streaming.provisioning import ingest_provisioning, upsert_services_stream

LINES = "provisioning_events"


def parsed_events(src: Sources) -> DataFrame:
    return prov.parse_lines(src.provisioning_events)


def ingest_from(spark: SparkSession, folder: str, file_glob: str | None, ws: Workspace, store: prov.SchemaStore,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain provisioning line files in ``folder`` into bronze.provisioning_events."""
    lines = prov.line_stream(spark, folder, file_glob, max_files_per_trigger)
    ingest_provisioning(lines, ws, store, checkpoint=checkpoint)
    return ws.table("bronze.provisioning_events").select(*prov.PROVISIONING_COLUMNS)


def provisioning_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally pick up provisioning lines into bronze.provisioning_events."""
    ws = Workspace(spark, label="provisioning_ingest")
    store = prov.SchemaStore(spark, ws.path("_schemas", "provisioning_events.json"))
    return ingest_from(spark, *stream_place(spark, data_dir, LINES), ws, store, ws.checkpoint("provisioning_ingest"))


def provisioning_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov.schema_drift(Sources(spark, data_dir).provisioning_events)


def services_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all provisioning events into silver.services."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, label="services_upsert")
    merged = svc.merge_events(svc.service_state(src.services), parsed_events(src))
    return ws.overwrite(merged, "silver.services").select(*svc.SERVICE_COLUMNS)


def upsert_stream_from(spark: SparkSession, folder: str, services: DataFrame, ws: Workspace, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply provisioning line files in ``folder`` to silver.services batch by batch."""
    lines = prov.line_stream(spark, folder, None, max_files_per_trigger)
    upsert_services_stream(lines, services, ws, checkpoint=checkpoint)
    return ws.table("silver.services").select(*svc.SERVICE_COLUMNS)


def service_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return svc.service_status_history(src.services, parsed_events(src))


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's provisioning events changed in recurring revenue."""
    src = Sources(spark, data_dir)
    return svc.revenue_movements(src.services, parsed_events(src))
