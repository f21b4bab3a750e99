"""Ordered-sequence operators that stay parallel when one key is hot.

A window partitioned only by a key (one equipment, one bus partition) sends
all of that key's rows to one task. These helpers partition by the key and a
fixed-width bucket of the ordering value instead, and stitch bucket edges
together through a small per-(key, bucket) table. Results are exact for any
bucket width; the width only sets how many rows one task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ossmill.config import new_run_dir

_B = "__bucket"


def _bucketed(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    tie_cols: Sequence[Column] = (),
    out_col: str = "previous_value",
) -> DataFrame:
    """Add ``out_col``: ``order_col`` of the row just before, per key.

    Rows are ordered by ``order_col`` (a long) then ``tie_cols``; the first
    row of a key gets NULL. ``width`` is the bucket width in ``order_col``
    units; any width is correct, it only sets the task granularity.
    """
    keys = list(keys)
    b = _bucketed(df, order_col, width)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(order_col), *tie_cols)
    b = b.withColumn("__prev_in_bucket", F.lag(order_col).over(w))
    edges = b.groupBy(*keys, _B).agg(F.max(order_col).alias("__bucket_max"))
    edges = edges.withColumn(
        "__carry", F.lag("__bucket_max").over(Window.partitionBy(*keys).orderBy(_B))
    ).drop("__bucket_max")
    return (
        b.join(edges, [*keys, _B], "left")
        .withColumn(out_col, F.coalesce("__prev_in_bucket", "__carry"))
        .drop("__prev_in_bucket", "__carry", _B)
    )


def with_trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    span: int,
    out_col: str = "trailing_count",
    width: int | None = None,
) -> DataFrame:
    """Add ``out_col``: rows of the same key with order value in
    ``[v - span, v]`` (both ends inclusive, the row itself included).

    The count is G(v) - G(v - span, exclusive), where G(x) counts the key's
    rows at or below x. G of each row is a prefix sum over the small
    per-(key, bucket) count table plus a running count inside its bucket.
    The exclusive lower count is an as-of lookup of G: a probe at
    ``v - span`` takes the G of the last row before it, in its own bucket or
    carried from earlier buckets. ``width`` (default ``span``) sets the task
    granularity independently of the span.
    """
    keys = list(keys)
    width = width or span
    cols = df.columns
    b = _bucketed(df, order_col, width)
    sizes = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    w_in = (
        Window.partitionBy(*keys, _B)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = b.join(sizes, [*keys, _B]).withColumn("__g", F.col("__before") + F.count(F.lit(1)).over(w_in))
    probes = ranked.select(
        *cols,
        "__g",
        (F.col(order_col) - F.lit(span)).alias("__pos"),
        F.lit(0).alias("__is_data"),
    )
    data = ranked.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols if c not in keys],
        *keys,
        "__g",
        F.col(order_col).alias("__pos"),
        F.lit(1).alias("__is_data"),
    ).select(*cols, "__g", "__pos", "__is_data")
    both = _bucketed(probes.unionByName(data), "__pos", width)
    w_run = (
        Window.partitionBy(*keys, _B)
        .orderBy("__pos", "__is_data")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    data_g = F.when(F.col("__is_data") == 1, F.col("__g"))
    both = both.withColumn("__last_g", F.last(data_g, ignorenulls=True).over(w_run))
    edges = both.groupBy(*keys, _B).agg(F.max(data_g).alias("__bucket_g"))
    edges = edges.withColumn(
        "__carry_g",
        F.max("__bucket_g").over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("__bucket_g")
    probed = both.where(F.col("__is_data") == 0).join(edges, [*keys, _B], "left")
    below = F.coalesce(F.col("__last_g"), F.col("__carry_g"), F.lit(0))
    return probed.select(*cols, (F.col("__g") - below).cast("long").alias(out_col))


def with_segment_start(
    df: DataFrame, keys: Sequence[str], order_col: str, is_start: Column, width: int, out_col: str
) -> DataFrame:
    """Add ``out_col``: the order value of the latest segment-start row at or
    before each row of the same key (the segment it belongs to).
    """
    keys = list(keys)
    b = _bucketed(df.withColumn("__seg_start", F.when(is_start, F.col(order_col))), order_col, width)
    w_in = (
        Window.partitionBy(*keys, _B)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = b.withColumn("__in_bucket", F.max("__seg_start").over(w_in))
    edges = b.groupBy(*keys, _B).agg(F.max("__seg_start").alias("__last_start"))
    edges = edges.withColumn(
        "__carry",
        F.max("__last_start").over(
            Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("__last_start")
    return (
        b.join(edges, [*keys, _B], "left")
        .withColumn(out_col, F.coalesce("__in_bucket", "__carry"))
        .drop("__seg_start", "__in_bucket", "__carry", _B)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    payload: Sequence[str],
    tie_cols: Sequence[str] = (),
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for each payload column: its value on the row just
    before, per key, ordered by ``order_col`` (a long) then ``tie_cols``.

    Like ``with_previous_value``, but the bucket edge carries the whole last
    row of each (key, bucket), chosen with ``max_by``.
    """
    keys = list(keys)
    order = [F.col(order_col), *[F.col(c) for c in tie_cols]]
    row = F.struct(*[F.col(c).alias(c) for c in payload])
    b = _bucketed(df, order_col, width)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    b = b.withColumn("__prev_in_bucket", F.lag(row).over(w))
    edges = b.groupBy(*keys, _B).agg(F.max_by(row, F.struct(*order)).alias("__last"))
    edges = edges.withColumn("__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy(_B))).drop("__last")
    joined = b.join(edges, [*keys, _B], "left").withColumn("__prev", F.coalesce("__prev_in_bucket", "__carry"))
    return joined.select(
        *df.columns, *[F.col("__prev")[c].alias(prefix + c) for c in payload]
    )


def with_running_totals(df: DataFrame, order: Sequence[Column], value: str, number: str, before: str) -> DataFrame:
    """Add a row's ``number`` in the order of the whole table, from 1, and
    ``before``, the exact sum of ``value`` (a long) over all earlier rows.

    Rows are dealt to tasks by ranges of the order. Each range is summed, and
    the sums of the ranges before a range are added to its own running ones.
    The ranges are written to the shared folder first, since Spark may draw
    other bounds when it computes them again. ``order`` should tell rows
    apart; rows equal in it are numbered in any order.
    """
    folder = new_run_dir(df.sparkSession, "ordered")
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    amount = F.col(value).cast("decimal(20,0)")
    sums = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__s"))
    # One row per range.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("__range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("__n", "__s")])
    inside = Window.partitionBy("__range").orderBy(*order)
    own = F.coalesce(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranged.join(sums, "__range").select(
        *df.columns,
        (F.col("__n") + F.row_number().over(inside)).cast("long").alias(number),
        (F.col("__s") + own).cast("decimal(38,0)").alias(before))
