"""Customer jobs: customer 360, insights and their rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ossmill.jobs import provisioning
from ossmill.operators import customers as cust
from ossmill.operators import services as svc
from ossmill.plans import erasure
from ossmill.plans.layers import Workspace
from ossmill.plans.tables import bronze_snapshot
from ossmill.sources.provisioning import SchemaStore
from ossmill.sources.tables import Sources, stream_place


def c360_frame(src: Sources, counts: str = "true") -> DataFrame:
    return cust.customer_360(src.customers, src.services, src.trouble_tickets, counts)


def insights_frame(src: Sources, as_of=None, counts: str = "true") -> DataFrame:
    return cust.customer_insights(src.customers, src.services, src.trouble_tickets, as_of, counts)


def with_sync_columns(insights: DataFrame) -> DataFrame:
    """Insights as stored: with nullable sync_status and sync_date."""
    return insights.withColumn("sync_status", F.lit(None).cast("string")).withColumn(
        "sync_date", F.lit(None).cast("timestamp")
    )


def customer_360(spark: SparkSession, data_dir: str, counts: str = "true") -> DataFrame:
    """Write silver.customer_360."""
    ws = Workspace(spark, label="customer_360")
    return ws.overwrite(c360_frame(Sources(spark, data_dir), counts), "silver.customer_360").select(*cust.C360_COLUMNS)


def customer_360_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_360(spark, data_dir, counts="joined")


def customer_insights(spark: SparkSession, data_dir: str, as_of=None, counts: str = "true") -> DataFrame:
    """Write gold.customer_insights (with empty sync columns)."""
    ws = Workspace(spark, label="customer_insights")
    stored = ws.overwrite(with_sync_columns(insights_frame(Sources(spark, data_dir), as_of, counts)), "gold.customer_insights")
    return stored.select(*cust.INSIGHT_COLUMNS)


def customer_insights_joined(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return customer_insights(spark, data_dir, as_of, counts="joined")


def customer_ticket_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return cust.customer_ticket_top(c360_frame(Sources(spark, data_dir)), k)


def revenue_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cust.revenue_rollup(insights_frame(Sources(spark, data_dir), as_of))


def churn_upsell_cube(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cust.churn_upsell_cube(insights_frame(Sources(spark, data_dir), as_of))


def ticket_volume_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cust.ticket_volume_forecast(Sources(spark, data_dir).trouble_tickets, as_of)


def service_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's monthly revenue and rank within its customer (true counts)."""
    src = Sources(spark, data_dir)
    return cust.service_revenue_rank(src.services, c360_frame(src))


def land_customer_tables(spark: SparkSession, data_dir: str, ws: Workspace) -> None:
    """Write those tables with customer data that the workspace does not hold yet."""
    src = Sources(spark, data_dir)
    missing = [n for n in ("customers", "services", "trouble_tickets") if ws.location(f"bronze.oss_{n}") is None]
    bronze_snapshot(ws, {n: getattr(src, n) for n in missing})
    if ws.location("bronze.crm_accounts") is None:
        ws.overwrite(src.crm_accounts, "bronze.crm_accounts")
    if ws.location("bronze.provisioning_events") is None:
        store = SchemaStore(spark, ws.path("_schemas", "provisioning_events.json"))
        provisioning.ingest_from(spark, *stream_place(spark, data_dir, provisioning.LINES), ws, store, ws.checkpoint("provisioning_ingest"))
    customers, services, tickets = (ws.table(f"bronze.oss_{n}") for n in ("customers", "services", "trouble_tickets"))
    if ws.location("silver.services") is None:
        ws.overwrite(svc.merge_events(svc.service_state(services), ws.table("bronze.provisioning_events")), "silver.services")
    if ws.location("silver.customer_360") is None:
        ws.overwrite(cust.customer_360(customers, services, tickets), "silver.customer_360")
    if ws.location("gold.customer_insights") is None:
        ws.overwrite(with_sync_columns(cust.customer_insights(customers, services, tickets)), "gold.customer_insights")


def customer_erasure(spark: SparkSession, data_dir: str, ids: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Erase former customers, or those in ``ids``, from every table that holds their data.

    ``root`` is the folder of lasting tables to erase from; tables that it lacks are landed first.
    """
    ws = Workspace(spark, root, label="customer_erasure")
    land_customer_tables(spark, data_dir, ws)
    if ids is None:
        ids = erasure.former_customers(ws.table("bronze.oss_customers"), ws.table("silver.services"))
    return erasure.erase_customers(ws, ids)
