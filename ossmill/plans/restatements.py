"""Daily region metrics, restated when late alarms land.

Alarms are counted once, on their landing day, per alarm day and equipment.
A landing day's run reads these counts for the alarm days that it changes and
nothing else, adds their new figures to the restatements and brings the
current metrics up to date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.operators import network as net
from ossmill.plans.layers import Workspace
from ossmill.plans.merge import replace_partitions, touched_partitions, upsert

COUNTS = "silver.landed_alarm_counts"
RESTATED = "gold.operational_metrics_restated"
CURRENT = "gold.operational_metrics"
METRICS = ("alarm_date", "region_id", "alarms", "critical_alarms", "affected_elements")


def restate_metrics(
    ws: Workspace, alarms: DataFrame, elements: DataFrame, landing_date: dt.date | None = None, region_id: int | None = None
) -> DataFrame:
    """Restate the metrics for every landing day, or for one day or region alone.

    Returns the restatements of that run. Earlier landing days that have no
    counts yet are counted as well.
    """
    landed = alarms
    if landing_date is not None:
        known = [] if ws.location(COUNTS) is None else [
            r[0] for r in ws.table(COUNTS).select("ingestion_date").distinct().collect() if r[0] != landing_date]
        landed = alarms.where((F.col("ingestion_date") <= F.lit(landing_date)) & ~F.col("ingestion_date").isin(known))
    replace_partitions(ws, COUNTS, net.landed_alarm_counts(landed), "ingestion_date")
    counts = ws.table(COUNTS)
    if landing_date is not None:
        changed = counts.where(F.col("ingestion_date") == F.lit(landing_date))
        counts = touched_partitions(counts.where(F.col("ingestion_date") <= F.lit(landing_date)), changed, "alarm_date")
    restated = net.restated_metrics(counts, elements, region_id)
    if landing_date is not None:
        restated = restated.where(F.col("ingestion_date") == F.lit(landing_date))
    upsert(ws, RESTATED, restated, ["ingestion_date", "alarm_date", "region_id"], "ingestion_date")
    written = ws.table(RESTATED)
    if landing_date is not None:
        written = written.where(F.col("ingestion_date") == F.lit(landing_date))
    if region_id is not None:
        written = written.where(F.col("region_id") == region_id)
    # A later landing day may have restated the same figures before.
    days = touched_partitions(ws.table(RESTATED), written, "alarm_date")
    last = days.groupBy("alarm_date", "region_id").agg(F.max_by(F.struct(*METRICS[2:]), "ingestion_date").alias("m"))
    upsert(ws, CURRENT, last.select("alarm_date", "region_id", "m.*"), ["alarm_date", "region_id"], "alarm_date")
    return written
