"""What connectivity alarms say about outages: how long elements were down, and
which linked element alarmed first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ossmill.config import as_of_date
from ossmill.functions.timecols import MICROS_PER_SECOND
from ossmill.operators.alarms import alarm_clear_times
from ossmill.operators.graph import undirected_edges

#: Alarm types that mean that an element has lost a connection.
OUTAGE_TYPES = ("LINK_DOWN", "INTERFACE_DOWN")

EPOCH = dt.date(1970, 1, 1)


def last_whole_month(as_of: dt.datetime | str | None) -> tuple[int, int]:
    """Start and end of the last calendar month that ended by ``as_of``, in microseconds."""
    end = as_of_date(as_of).replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return tuple((day - EPOCH).days * 86_400 * MICROS_PER_SECOND for day in (start, end))


def covered_time(intervals: DataFrame, key: str, bucket_hours: int = 6) -> DataFrame:
    """Per ``key``: ``covered``, the time that at least one of its intervals
    [start, end) covers. Overlaps count once.

    Intervals are cut at bucket bounds and merged per (key, bucket), so a key
    with very many intervals is spread over its buckets.
    """
    width = F.lit(bucket_hours * 3600 * MICROS_PER_SECOND)
    buckets = F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))
    cut = intervals.where("start < end").select(key, "start", "end", F.explode(buckets).alias("bucket")).select(
        key, "bucket", F.greatest("start", F.col("bucket") * width).alias("start"), F.least("end", (F.col("bucket") + 1) * width).alias("end"))
    before = Window.partitionBy(key, "bucket").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    return cut.select(key, F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy(key).agg(F.sum("fresh").alias("covered"))


def element_availability(inventory: DataFrame, alarms: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per inventory element, its downtime in the last whole month and the
    share of the month without it.

    An outage lasts from a connectivity alarm to the next CLEARED alarm of its
    equipment and type, or for good if there is none. Alarms that end with the
    same clearing are one outage from the first of them.
    """
    month_start, month_end = last_whole_month(as_of)
    raised = alarms.where(F.col("alarm_type").isin(*OUTAGE_TYPES) & (F.col("timestamp") < F.timestamp_micros(F.lit(month_end))))
    # A clearing after the month ends an outage no earlier than the month does, so later alarms are not needed.
    outages = alarm_clear_times(raised).groupBy("equipment_id", "alarm_type", "cleared_at").agg(F.min("raised_at").alias("raised_at"))
    clipped = outages.select(
        F.col("equipment_id").alias("element_id"),
        F.greatest(F.unix_micros("raised_at"), F.lit(month_start)).alias("start"),
        F.least(F.coalesce(F.unix_micros("cleared_at"), F.lit(month_end)), F.lit(month_end)).alias("end"))
    down = F.coalesce("covered", F.lit(0)).cast("double")
    return inventory.select("element_id").join(covered_time(clipped, "element_id"), "element_id", "left").select(
        "element_id",
        (down / F.lit(float(MICROS_PER_SECOND))).alias("down_seconds"),
        (F.lit(100.0) * (F.lit(1.0) - down / F.lit(float(month_end - month_start)))).alias("availability_pct"))


CAUSE_COLUMNS = ("alarm_id", "equipment_id", "timestamp", "ingestion_time", "cause_equipment_id", "cause_time")


def _first_events(events: DataFrame, probes: DataFrame, span: int) -> DataFrame:
    """Each probe (stream, at, ...) with ``cause``, the earliest event (stream,
    time, source) of its stream in [at, at + span); ties go to the least source.

    Both are dealt by stream and a bucket as long as the span. An event also
    goes to the bucket before its own, where the probes are whose span
    reaches it, so no bucket needs another.
    """
    bucket = F.floor(F.col("time") / F.lit(span))
    extra = [c for c in probes.columns if c not in ("stream", "at")]
    nothing = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in extra]
    seen = events.select("stream", F.explode(F.array(bucket, bucket - 1)).alias("bucket"), F.col("time").alias("at"), F.struct("time", "source").alias("event"), *nothing)
    asked = probes.select("stream", F.floor(F.col("at") / F.lit(span)).alias("bucket"), "at", F.lit(None).cast(seen.schema["event"].dataType).alias("event"), *extra)
    # From late to early, events first: the least event so far is the first one after the probe.
    later = Window.partitionBy("stream", "bucket").orderBy(F.desc("at"), F.asc_nulls_last("event")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = seen.unionByName(asked).withColumn("cause", F.min("event").over(later)).where("event is null")
    return found.where(F.col("cause.time") < F.col("at") + span).select(*extra, "cause")


def alarm_probable_cause(alarms: DataFrame, circuits: DataFrame, minutes: int = 5) -> DataFrame:
    """Every alarm, but no clearing, with the linked element that alarmed first
    in the ``minutes`` before it (NULL if none did).

    For each link the quieter element moves: either its alarms go to the
    stream of the busier one's neighbours, or they look into the busier
    one's own stream. So the work is bounded by the quieter ends' alarms, and
    the alarms of a hub are not repeated for each of its links.
    """
    span = minutes * 60 * MICROS_PER_SECOND
    raised = alarms.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull() & ~F.col("severity").eqNullSafe("CLEARED"))
    times = raised.select(F.col("equipment_id").alias("element"), F.unix_micros("timestamp").alias("time")).distinct()
    counts = times.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    pairs = undirected_edges(circuits)
    links = (
        pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).toDF("element", "source")
        .join(counts, "element").withColumnRenamed("n", "own")
        .join(counts.toDF("source", "other"), "source"))
    quiet_source, quiet_element = links.where("other < own"), links.where("other >= own")

    around = F.concat(F.lit("around "), F.col("element"))
    pushed = times.withColumnRenamed("element", "source").join(quiet_source, "source").select(around.alias("stream"), "time", "source")
    hubs = quiet_source.select("element").distinct()
    own = times.join(quiet_element.select("source").distinct(), F.col("element") == F.col("source")).select(
        F.concat(F.lit("of "), F.col("element")).alias("stream"), "time", "source")
    asked = times.join(hubs, "element").select(around.alias("stream"), "element", "time").unionByName(
        times.join(quiet_element, "element").select(F.concat(F.lit("of "), F.col("source")).alias("stream"), "element", "time"))

    probes = asked.select("stream", (F.col("time") - span).alias("at"), "element", F.col("time").alias("own_time"))
    causes = _first_events(pushed.unionByName(own), probes, span).groupBy("element", "own_time").agg(F.min("cause").alias("cause"))
    same = (F.col("equipment_id") == F.col("element")) & (F.unix_micros("timestamp") == F.col("own_time"))
    return raised.join(causes, same, "left").select(
        "alarm_id", "equipment_id", "timestamp", "ingestion_time",
        F.col("cause.source").alias("cause_equipment_id"), F.timestamp_micros("cause.time").alias("cause_time"))
