"""Migration checks and preparation: reconciliation, snapshot diffs, live-copy
sync, column preparation and transfer estimates."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ossmill.operators.sequence import with_running_totals

# Link speeds the transfer estimate reports, in gigabits per second.
LINK_GBPS = (1, 10, 100)


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of a row over ``cols`` with NULLs marked, so (x, NULL) and (NULL, x) differ."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def partition_checksums(df: DataFrame, partition_col: str, cols: Sequence[str]) -> DataFrame:
    """Per partition value: row count and the order-free sum of row hashes."""
    return df.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_hash(cols).cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"),
    )


def reconcile_tables(source: DataFrame, copy: DataFrame, partition_col: str) -> DataFrame:
    """Compare a copy with its source by row count and checksum per partition."""
    cols = source.columns
    s = partition_checksums(source, partition_col, cols).alias("s")
    c = partition_checksums(copy.select(*cols), partition_col, cols).alias("c")
    j = s.join(c, F.col(f"s.{partition_col}").eqNullSafe(F.col(f"c.{partition_col}")), "full_outer")
    src_rows = F.coalesce(F.col("s.rows"), F.lit(0)).cast("long")
    copy_rows = F.coalesce(F.col("c.rows"), F.lit(0)).cast("long")
    return j.select(
        F.coalesce(F.col(f"s.{partition_col}"), F.col(f"c.{partition_col}")).alias(partition_col),
        src_rows.alias("source_rows"),
        copy_rows.alias("copy_rows"),
        F.col("s.checksum").alias("source_checksum"),
        F.col("c.checksum").alias("copy_checksum"),
        ((src_rows == copy_rows) & F.col("s.checksum").eqNullSafe(F.col("c.checksum"))).alias("matched"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose set of distinct rows differs between two snapshots.

    Rows present on one side only come from two set differences, which
    shuffle on whole rows, so a key with very many rows is spread out. Their
    keys are then classified by whether each side has the key at all.
    """
    cols = new.columns
    o = old.select(*cols).where(F.col(key).isNotNull())
    n = new.select(*cols).where(F.col(key).isNotNull())
    changed = o.subtract(n).select(key).unionByName(n.subtract(o).select(key)).distinct()
    old_keys = o.select(key).distinct().withColumn("__in_old", F.lit(True))
    new_keys = n.select(key).distinct().withColumn("__in_new", F.lit(True))
    j = changed.join(old_keys, key, "left").join(new_keys, key, "left")
    change = F.when(F.col("__in_old").isNull(), "INSERT").when(F.col("__in_new").isNull(), "DELETE").otherwise("UPDATE")
    return j.select(key, change.alias("change"))


def apply_changes(copy: DataFrame, source: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The copy after a change set: changed keys take the source's distinct rows,
    deleted keys go, other keys keep their (distinct) rows; NULL keys go."""
    cols = source.columns
    changed = changes.select(key)
    kept = copy.select(*cols).where(F.col(key).isNotNull()).join(changed, key, "left_anti")
    fresh = source.select(*cols).join(changes.where(F.col("change") != "DELETE").select(key), key, "left_semi")
    return kept.unionByName(fresh).distinct()


# White space as Python's str.strip() sees it.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def trim_space(c: Column) -> Column:
    """Trim white space (Unicode included) from both ends."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def collapse_space(c: Column) -> Column:
    return F.regexp_replace(trim_space(c), rf"{_WS}+", " ")


def prepare_columns(customers: DataFrame, key: Column) -> DataFrame:
    """Normalise customer text and encrypt contact data (AES-GCM with ``key``)."""
    name = collapse_space(F.col("customer_name"))
    acct = F.upper(trim_space(F.col("account_type")))
    email = F.lower(trim_space(F.col("contact_email")))
    phone = trim_space(F.col("contact_phone"))
    return customers.select(
        "customer_id",
        F.nullif(name, F.lit("")).alias("customer_name"),
        F.nullif(acct, F.lit("")).alias("account_type"),
        F.aes_encrypt(email, key, F.lit("GCM")).alias("contact_email_enc"),
        F.aes_encrypt(phone, key, F.lit("GCM")).alias("contact_phone_enc"),
        "created_at",
    )


def transfer_estimate(manifest: DataFrame, speeds: Sequence[int] = LINK_GBPS) -> DataFrame:
    """Per source and link speed: files, bytes and transfer time in decimal units."""
    per_source = manifest.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )
    gbps = F.explode(F.array(*[F.lit(int(s)) for s in speeds])).alias("gbps")
    gigabits = (F.col("bytes") * 8).cast("double") / F.lit(1e9)
    return (
        per_source.select("source", gbps, "files", "bytes")
        .withColumn("gigabits", gigabits)
        .withColumn("seconds", F.col("gigabits") / F.col("gbps"))
        .withColumn("days", F.col("seconds") / F.lit(86400.0))
        .select("source", F.col("gbps").cast("int").alias("gbps"), "files", "bytes", "gigabits", "seconds", "days")
    )


#: Bytes that a link of 1 Gbps moves in a day, in decimal units.
BYTES_PER_GBPS_DAY = 86_400 * 10**9 // 8


def migration_schedule(manifest: DataFrame, gbps: float = 1) -> DataFrame:
    """Per file, its place in the queue over one link of ``gbps``, the bytes
    before it, when it starts and on which day (0 is the first).

    Sources move one after another, in binary order with unnamed ones last,
    and each source's oldest files first. Missing and negative sizes count as 0.
    """
    files = manifest.select("file_id", "source", "modified_at", F.greatest(F.coalesce("bytes", F.lit(0)), F.lit(0)).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("modified_at"), F.col("file_id"), F.col("size")]
    queue = with_running_totals(files, order, "size", "queue_no", "bytes_before")
    # As whole numbers, so that a file at the very start of a day is not rounded into the day before.
    speed = Fraction(str(gbps))
    day = F.expr(f"(CAST(bytes_before AS DECIMAL(30,0)) * {speed.denominator}) DIV {BYTES_PER_GBPS_DAY * speed.numerator}")
    return queue.select(
        "file_id", "source", "queue_no", "bytes_before",
        (F.col("bytes_before").cast("double") * 8 / F.lit(1e9) / F.lit(float(gbps))).alias("start_seconds"),
        day.cast("long").alias("transfer_day"))
