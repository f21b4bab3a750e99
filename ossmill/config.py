"""Run-wide settings: the as-of instant and the shared work folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc

# Instant that "now" means for a run when the caller does not pass one.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=UTC)

_CONF_BASE = "spark.checkpoint.dir"


def as_of_instant(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise an as-of value to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def as_of_date(as_of: dt.datetime | str | None) -> dt.date:
    return as_of_instant(as_of).date()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, a local session gets a fresh local folder, registered so
    that ``DataFrame.checkpoint`` works too; on a cluster that is an error,
    because its machines would not share the folder.
    """
    base = spark.conf.get(_CONF_BASE, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{_CONF_BASE} must name a folder that all machines of the cluster share")
    if not base:
        base = tempfile.mkdtemp(prefix="ossmill-")
        spark.conf.set(_CONF_BASE, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no other run uses."""
    run = f"{label}-{dt.datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return os.path.join(shared_dir(spark), "runs", run)
