"""Alarm operators over bronze alarms: landing parse, dedup, delays,
quarantine, sequence gaps, feed union, trailing windows and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.functions.parsing import ALARM_FIELDS, BRONZE_ALARM_COLUMNS, alarm_columns, decode_utf8_lenient
from ossmill.functions.timecols import MICROS_PER_SECOND, seconds_between, utc_date
from ossmill.operators.quantiles import lower_median
from ossmill.operators.sequence import with_previous_value, with_segment_start, with_trailing_count


def bronze_alarms(messages: DataFrame) -> DataFrame:
    """Parse alarm messages (``body``, ``enqueued_time``) to bronze alarm rows.

    One row per message, repeats included; works on batch and streaming
    frames alike.
    """
    return messages.select(*alarm_columns(F.col("body"), F.col("enqueued_time")))


def dedup_alarms(alarms: DataFrame) -> DataFrame:
    """One row per alarm_id with the fields of its earliest delivery and the
    number of deliveries; rows without alarm_id pass through once each."""
    row = F.struct(*[F.col(c) for c in BRONZE_ALARM_COLUMNS if c != "alarm_id"])
    keyed = (
        alarms.where(F.col("alarm_id").isNotNull())
        .groupBy("alarm_id")
        .agg(F.min_by(row, F.col("ingestion_time")).alias("r"), F.count(F.lit(1)).alias("deliveries"))
        .select("alarm_id", "r.*", "deliveries")
    )
    loose = alarms.where(F.col("alarm_id").isNull()).withColumn("deliveries", F.lit(1).cast("long"))
    cols = [*BRONZE_ALARM_COLUMNS, "deliveries"]
    return keyed.select(*cols).unionByName(loose.select(*cols))


def late_alarms(alarms: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    """Alarms enqueued more than ``threshold_seconds`` after they were raised."""
    delay = seconds_between(F.col("ingestion_time"), F.col("timestamp"))
    return (
        alarms.where(F.col("timestamp").isNotNull())
        .select(
            "alarm_id",
            "equipment_id",
            "timestamp",
            "ingestion_time",
            delay.alias("delay_seconds"),
            (utc_date(F.col("timestamp")) != utc_date(F.col("ingestion_time"))).alias("crosses_date"),
        )
        .where(F.col("delay_seconds") > F.lit(float(threshold_seconds)))
    )


def ingest_lag_stats(alarms: DataFrame, late_seconds: float = 3600) -> DataFrame:
    """Per ingestion date: count, mean, exact lower median and max of the delivery lag."""
    timed = alarms.where(F.col("timestamp").isNotNull()).select(
        "ingestion_date",
        (F.unix_micros("ingestion_time") - F.unix_micros("timestamp")).alias("lag_us"),
    )
    lag_s = F.col("lag_us").cast("double") / F.lit(float(MICROS_PER_SECOND))
    stats = timed.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.avg(lag_s).alias("mean_lag"),
        F.max(lag_s).alias("max_lag"),
        F.count_if(lag_s > F.lit(float(late_seconds))).alias("late"),
    )
    median = lower_median(timed, ["ingestion_date"], "lag_us", MICROS_PER_SECOND, "median_us")
    return stats.join(median, "ingestion_date", "left").select(
        "ingestion_date",
        "alarms",
        "mean_lag",
        (F.col("median_us").cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("median_lag"),
        "max_lag",
        "late",
    )


QUARANTINE_COLUMNS = ("bus_partition", "sequence_number", "enqueued_time", "reason", "body_text")


def quarantine_reason(alarm_cols: dict) -> F.Column:
    c = alarm_cols
    all_null = None
    for n in ALARM_FIELDS:
        cond = c[n].isNull()
        all_null = cond if all_null is None else (all_null & cond)
    return (
        F.when(all_null, "UNPARSEABLE")
        .when(c["alarm_id"].isNull(), "MISSING_ALARM_ID")
        .when(c["equipment_id"].isNull(), "MISSING_EQUIPMENT_ID")
        .when(c["timestamp"].isNull(), "MISSING_TIMESTAMP")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their bronze alarm columns and a quarantine reason (NULL when good)."""
    parsed = messages.select(
        "bus_partition", "sequence_number", "enqueued_time", "body", *alarm_columns(F.col("body"), F.col("enqueued_time"))
    )
    reason = quarantine_reason({n: F.col(n) for n in ALARM_FIELDS})
    return parsed.withColumn("reason", reason)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "bus_partition",
        "sequence_number",
        "enqueued_time",
        "reason",
        decode_utf8_lenient(F.col("body")).alias("body_text"),
    )


def good_alarms(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*BRONZE_ALARM_COLUMNS)


def sequence_gaps(messages: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Runs of missing sequence numbers strictly inside each bus partition's range."""
    seqs = messages.select("bus_partition", "sequence_number").distinct()
    prev = with_previous_value(seqs, ["bus_partition"], "sequence_number", bucket, out_col="prev_seq")
    return prev.where(F.col("sequence_number") - F.col("prev_seq") > 1).select(
        "bus_partition",
        (F.col("prev_seq") + 1).alias("gap_start"),
        (F.col("sequence_number") - 1).alias("gap_end"),
        (F.col("sequence_number") - F.col("prev_seq") - 1).alias("missing"),
    )


FEED_COLUMNS = ("feed",) + ALARM_FIELDS + ("ingestion_time",)


def alarm_feed_union(stream_alarms: DataFrame, xml_alarms: DataFrame) -> DataFrame:
    """Stream and legacy XML alarms in one table, labelled by feed."""
    s = stream_alarms.select(F.lit("STREAM").alias("feed"), *ALARM_FIELDS, "ingestion_time")
    x = xml_alarms.select(
        F.lit("XML").alias("feed"), *ALARM_FIELDS, F.col("received_at").alias("ingestion_time")
    )
    return s.unionByName(x)


def _timed(alarms: DataFrame) -> DataFrame:
    return alarms.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "__t", F.unix_micros("timestamp")
    )


def alarm_time_window(alarms: DataFrame, window_hours: int = 24, bucket_minutes: int = 60) -> DataFrame:
    """Per alarm: same-equipment alarms in the trailing window and seconds since the previous one.

    Both are computed per (equipment, ``bucket_minutes`` bucket), so one task
    holds at most one bucket of one equipment's alarms.
    """
    span = window_hours * 3600 * MICROS_PER_SECOND
    width = bucket_minutes * 60 * MICROS_PER_SECOND
    timed = _timed(alarms).select("alarm_id", "equipment_id", "timestamp", "ingestion_time", "__t")
    prev = with_previous_value(
        timed,
        ["equipment_id"],
        "__t",
        width,
        tie_cols=[F.col("alarm_id").asc_nulls_first(), F.col("ingestion_time")],
        out_col="__prev_t",
    )
    counted = with_trailing_count(prev, ["equipment_id"], "__t", span, out_col="alarms_in_window", width=width)
    return counted.select(
        "alarm_id",
        "equipment_id",
        "timestamp",
        "ingestion_time",
        "alarms_in_window",
        ((F.col("__t") - F.col("__prev_t")).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias(
            "seconds_since_previous"
        ),
    )


def alarm_bursts(alarms: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Bursts of each equipment's alarms separated by more than ``gap_minutes`` of silence.

    Ordering runs per (equipment, ``bucket_minutes`` bucket); a burst may
    span many buckets.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    width = bucket_minutes * 60 * MICROS_PER_SECOND
    timed = _timed(alarms).select("equipment_id", "severity", "__t")
    prev = with_previous_value(timed, ["equipment_id"], "__t", width, out_col="__prev_t")
    starts = F.col("__prev_t").isNull() | ((F.col("__t") - F.col("__prev_t")) > F.lit(gap))
    seg = with_segment_start(prev, ["equipment_id"], "__t", starts, width, "__start")
    return seg.groupBy("equipment_id", "__start").agg(
        F.max("__t").alias("__end"),
        F.count(F.lit(1)).alias("alarms"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"),
    ).select(
        "equipment_id",
        F.timestamp_micros("__start").alias("burst_start"),
        F.timestamp_micros("__end").alias("burst_end"),
        "alarms",
        "critical_alarms",
    )


CLEAR_COLUMNS = ("alarm_id", "equipment_id", "alarm_type", "severity", "raised_at", "cleared_at", "clear_seconds")


def alarm_clear_times(alarms: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each raised alarm with the first CLEARED alarm of the same equipment and
    alarm type at or after it, and the seconds between them (NULL if none).

    A forward as-of join. It runs as a segment search over reversed time, per
    (equipment, type, ``bucket_minutes`` bucket), so a noisy element is not
    one task.
    """
    keys = ["equipment_id", "alarm_type"]
    a = alarms.where(
        F.col("equipment_id").isNotNull() & F.col("alarm_type").isNotNull() & F.col("timestamp").isNotNull()
    ).select("alarm_id", *keys, "severity", "timestamp", (-F.unix_micros("timestamp")).alias("__neg"))
    is_clear = F.col("severity") == "CLEARED"
    seg = with_segment_start(a, keys, "__neg", is_clear, bucket_minutes * 60 * MICROS_PER_SECOND, "__clear_neg")
    cleared = F.timestamp_micros(-F.col("__clear_neg"))
    return seg.where(~F.coalesce(is_clear, F.lit(False))).select(
        "alarm_id",
        *keys,
        "severity",
        F.col("timestamp").alias("raised_at"),
        cleared.alias("cleared_at"),
        ((-F.col("__clear_neg") - F.unix_micros("timestamp")).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias(
            "clear_seconds"
        ),
    )


def element_mttr(clear_times: DataFrame) -> DataFrame:
    """Per equipment and UTC month of raising: alarms raised, how many were
    cleared, and the mean and longest time to clear in seconds."""
    month = F.trunc(utc_date(F.col("raised_at")), "month")
    return clear_times.groupBy("equipment_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("raised"),
        F.count("cleared_at").alias("cleared"),
        F.avg("clear_seconds").alias("mean_clear_seconds"),
        F.max("clear_seconds").alias("max_clear_seconds"),
    )
