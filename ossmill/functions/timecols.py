"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text ('T' or space, optional fraction) to an instant.

    An offset or 'Z' is applied; text without one is read as UTC, whatever
    the session time zone. Unparseable text, or a time without a date, gives NULL.
    """
    has_zone = text.rlike(r"(?i)\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)$")
    normalised = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), normalised.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, e.g. 2026-07-01T00:00:00Z."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    sec_of_day = F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)
    hh = F.lpad(F.floor(sec_of_day / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.floor(F.pmod(sec_of_day, F.lit(60))).cast("string"), 2, "0")
    frac = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    frac_txt = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )
    return F.concat(day.cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_txt, F.lit("Z"))
