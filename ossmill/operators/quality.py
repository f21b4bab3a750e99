"""Data-quality checks: dangling references and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.operators.migration import trim_space


def reference_check(name: str, referring: DataFrame, ref_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """One row: rows, NULL references and references with no equal key.

    References are counted per value first, so a hot value is one row when
    it meets the key table.
    """
    per_value = referring.groupBy(F.col(ref_col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    known = keys.select(F.col(key_col).alias("ref")).where(F.col("ref").isNotNull()).distinct().withColumn("known", F.lit(True))
    j = per_value.join(known, "ref", "left")
    return j.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_refs"),
        F.coalesce(
            F.sum(F.when(F.col("ref").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)
        ).cast("long").alias("orphan_refs"),
    ).select(F.lit(name).alias("check"), "total_rows", "null_refs", "orphan_refs")


ROW_MARKER = "\u0000row"


def _long_form(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, value, is_text) for every cell, plus one
    row-key entry per row (the whole row as JSON, NULLs kept) under
    ``ROW_MARKER``."""
    fields = df.schema.fields
    text_cols = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    pairs = ", ".join(f"'{f.name}', CAST(`{f.name}` AS STRING)" for f in fields)
    cells = df.selectExpr(f"stack({len(fields)}, {pairs}) AS (column_name, value)")
    cells = cells.withColumn("is_text", F.col("column_name").isin(*text_cols) if text_cols else F.lit(False))
    row_key = F.to_json(F.struct(*[F.col(f"`{f.name}`") for f in fields]),
                        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    rows = df.select(F.lit(ROW_MARKER).alias("column_name"), row_key.alias("value"), F.lit(False).alias("is_text"))
    return cells.unionByName(rows).withColumn("table_name", F.lit(table_name))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, blank strings, exact distinct non-NULL
    values, plus each table's repeated first-column values and repeated rows.

    All tables are unpivoted to (table, column, value-as-text) and counted per
    value in one aggregation, so frequent values are combined map-side and
    every table shares one shuffle. Whole rows are counted the same way
    through an exact JSON row key.
    """
    long = None
    for name, df in tables.items():
        part = _long_form(name, df)
        long = part if long is None else long.unionByName(part)
    per_value = long.groupBy("table_name", "column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & (trim_space(F.col("value")) == "")
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    firsts = F.create_map(*[x for name, df in tables.items() for x in (F.lit(name), F.lit(df.columns[0]))])
    per_table = Window.partitionBy("table_name")
    first_dups = F.max(
        F.when(F.col("column_name") == firsts[F.col("table_name")], F.col("rows") - F.col("distinct_values"))
    ).over(per_table)
    row_dups = F.max(F.when(F.col("column_name") == ROW_MARKER, F.col("rows") - F.col("distinct_values"))).over(per_table)
    return stats.select(
        "table_name",
        "column_name",
        "rows",
        "nulls",
        "blanks",
        "distinct_values",
        F.coalesce(first_dups, F.lit(0)).cast("long").alias("repeated_first_column"),
        F.coalesce(row_dups, F.lit(0)).cast("long").alias("repeated_rows"),
    ).where(F.col("column_name") != ROW_MARKER)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """The profile of one table."""
    return profile_tables({table_name: df})
