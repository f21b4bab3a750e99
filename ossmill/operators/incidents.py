"""One timeline of what happened to the elements of the inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.functions.timecols import MICROS_PER_DAY, utc_date
from ossmill.operators.sequence import with_segment_start


def incident_timeline(
    inventory: DataFrame,
    alarms: DataFrame,
    tickets: DataFrame,
    changes: DataFrame,
    region_id: int | None = None,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Alarms, tickets and configuration changes of inventory elements, each with the element's latest change until then.

    ``alarms`` has one row per alarm and ``changes`` is the change log of the
    backups, where a device's first backup is no change. A run for one region
    or for some UTC dates gives the full timeline's rows for them: changes
    before ``first_date`` are still looked up. Changes are looked up per
    element and day, so an element with very many alarms is not one task.
    """
    none = F.lit(None).cast("string")
    midnight = F.timestamp_micros(F.unix_date("created_date").cast("long") * MICROS_PER_DAY)
    events = (
        alarms.select(F.col("equipment_id").alias("element_id"), F.col("timestamp").alias("event_time"), F.lit("ALARM").alias("kind"), F.col("alarm_id").alias("reference"), "severity")
        .unionByName(tickets.select("element_id", midnight.alias("event_time"), F.lit("TICKET").alias("kind"), F.col("ticket_id").cast("string").alias("reference"), "severity"))
        .unionByName(
            changes.where(F.col("previous_path").isNotNull()).select(
                F.col("device").alias("element_id"), F.col("modification_time").alias("event_time"), F.lit("CONFIG").alias("kind"), F.col("path").alias("reference"), none.alias("severity")))
        .where(F.col("event_time").isNotNull())
    )
    is_change, day = F.col("kind") == "CONFIG", utc_date(F.col("event_time"))
    if last_date is not None:
        events = events.where(day <= F.lit(last_date))
    if first_date is not None:
        events = events.where(is_change | (day >= F.lit(first_date)))
    elements = inventory.select("element_id", "region_id")
    if region_id is not None:
        elements = elements.where(F.col("region_id") == region_id)
    timed = events.join(elements, "element_id").withColumn("__t", F.unix_micros("event_time"))
    found = with_segment_start(timed, ["element_id"], "__t", is_change, MICROS_PER_DAY, "__change")
    if first_date is not None:
        found = found.where(day >= F.lit(first_date))
    return found.select("region_id", "element_id", "event_time", "kind", "reference", "severity", F.timestamp_micros("__change").alias("last_change_time"))
