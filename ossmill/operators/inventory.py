"""Network inventory: one clean row per element, and rollups over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.config import as_of_instant
from ossmill.functions import rules

ELEMENT_COLUMNS = (
    "element_id",
    "region_id",
    "hostname",
    "ip_address",
    "operational_status",
    "element_type",
    "vendor",
    "model",
    "site_code",
    "installed_date",
    "updated_at",
)

INVENTORY_COLUMNS = ELEMENT_COLUMNS + (
    "circuit_id",
    "last_updated",
    "network_status",
    "data_quality_score",
)


def _nulls_last(c: str) -> list:
    return [F.col(c).isNull(), F.col(c)]


def latest_element_rows(elements: DataFrame) -> DataFrame:
    """One row per element_id: latest updated_at (NULL oldest), then the
    smallest operational_status, hostname, ip_address (binary order, NULL last).

    Done as one hash aggregation with ``min_by`` over a composite key rather
    than a window, so the per-key choice is combined map-side.
    """
    key = F.struct(
        F.col("updated_at").isNull(),
        -F.unix_micros("updated_at"),
        *_nulls_last("operational_status"),
        *_nulls_last("hostname"),
        *_nulls_last("ip_address"),
    )
    row = F.struct(*[F.col(c) for c in ELEMENT_COLUMNS])
    return (
        elements.groupBy("element_id")
        .agg(F.min_by(row, key).alias("r"))
        .select("r.*")
    )


def lowest_outgoing_circuit(circuits: DataFrame) -> DataFrame:
    """Per source element, its lowest circuit_id (pre-aggregated before joining)."""
    return (
        circuits.where(F.col("source_element_id").isNotNull())
        .groupBy(F.col("source_element_id").alias("element_id"))
        .agg(F.min("circuit_id").alias("circuit_id"))
    )


def network_inventory(
    elements: DataFrame, circuits: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Clean inventory: keyed rows only, one per element, with circuit, status and quality."""
    kept = elements.where(F.col("element_id").isNotNull() & F.col("region_id").isNotNull())
    latest = latest_element_rows(kept)
    joined = latest.join(lowest_outgoing_circuit(circuits), "element_id", "left")
    return joined.select(
        *ELEMENT_COLUMNS,
        F.col("circuit_id").cast("long"),
        F.lit(as_of_instant(as_of)).cast("timestamp").alias("last_updated"),
        rules.network_status(F.col("operational_status")).alias("network_status"),
        rules.data_quality_score(F.col("hostname"), F.col("ip_address")).alias("data_quality_score"),
    )


def region_inventory_summary(inventory: DataFrame) -> DataFrame:
    """Elements per region, status and quality score, with circuit coverage."""
    return inventory.groupBy("region_id", "network_status", "data_quality_score").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count("circuit_id").alias("with_circuit"),
    )


def circuit_capacity_by_region(circuits: DataFrame, inventory: DataFrame) -> DataFrame:
    """Bandwidth leaving elements of each region, per circuit type.

    Circuits are first reduced per (source element, type), so elements that
    source many circuits cost one row each in the join.
    """
    per_source = (
        circuits.where(F.col("source_element_id").isNotNull())
        .groupBy("source_element_id", "circuit_type")
        .agg(
            F.count(F.lit(1)).alias("circuits"),
            F.sum("bandwidth_mbps").alias("total_mbps"),
            F.count_if(F.col("circuit_status") == "IN_SERVICE").alias("in_service"),
        )
    )
    regions = inventory.select(F.col("element_id").alias("source_element_id"), "region_id")
    return (
        per_source.join(regions, "source_element_id")
        .groupBy("region_id", "circuit_type")
        .agg(
            F.sum("circuits").cast("long").alias("circuits"),
            F.sum("total_mbps").cast("long").alias("total_mbps"),
            F.sum("in_service").cast("long").alias("in_service"),
        )
    )
