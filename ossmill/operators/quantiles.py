"""Exact order statistics by histogram refinement.

A per-group median via ``percentile`` or a sorted window holds a whole group
in one task. Here the rank is located in two aggregation passes: counts per
coarse bin find the bin holding the wanted rank, then counts per exact value
inside only those bins find the value. Every step is a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, coarse_width: int, out_col: str
) -> DataFrame:
    """Per group, the lower median of the non-NULL long ``value_col``.

    The lower median is the value of rank ``ceil(n / 2)`` (1-based) among the
    sorted values.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull()).select(
        *g, F.col(value_col).alias("__v"), F.floor(F.col(value_col) / coarse_width).alias("__bin")
    )
    bins = vals.groupBy(*g, "__bin").agg(F.count(F.lit(1)).alias("__cnt"))
    w_cum = Window.partitionBy(*g).orderBy("__bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("__cum", F.sum("__cnt").over(w_cum)).withColumn(
        "__n", F.sum("__cnt").over(Window.partitionBy(*g))
    )
    want = F.floor((F.col("__n") + 1) / 2)
    target = bins.where((F.col("__cum") >= want) & (F.col("__cum") - F.col("__cnt") < want)).select(
        *g, "__bin", (want - (F.col("__cum") - F.col("__cnt"))).alias("__rank")
    )
    exact = (
        vals.join(target.select(*g, "__bin"), [*g, "__bin"], "left_semi")
        .groupBy(*g, "__bin", "__v")
        .agg(F.count(F.lit(1)).alias("__cnt"))
        .join(target, [*g, "__bin"])
    )
    w_val = Window.partitionBy(*g).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    exact = exact.withColumn("__cum", F.sum("__cnt").over(w_val))
    return exact.where(
        (F.col("__cum") >= F.col("__rank")) & (F.col("__cum") - F.col("__cnt") < F.col("__rank"))
    ).select(*g, F.col("__v").alias(out_col))
