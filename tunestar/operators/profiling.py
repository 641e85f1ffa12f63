"""Table profiling: row counts, distinct values per column and candidate-key tests.

Each profile is one aggregation pass per table; results are small report DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, every row counted."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ])


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values, NULL count and row count per column, one row per column.

    Each column is profiled by its own aggregation over a one-column scan, so Parquet reads only
    that column and duplicates are removed map-side before the shuffle; one combined aggregation
    with many exact distinct counts would instead copy every row once per column.
    """
    columns = list(columns or df.columns)
    return _union([
        df.select(F.col(c).alias("_v")).agg(
            F.count_distinct("_v").alias("distinct_values"),
            F.count_if(F.col("_v").isNull()).alias("null_count"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(c).alias("column_name"), "distinct_values", "null_count", "row_count")
        for c in columns
    ])


def approx_column_cardinality(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column, one pass, mergeable sketches."""
    columns = list(columns or df.columns)
    wide = df.agg(*[
        F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(columns)
    ])
    pairs = ", ".join(f"'{c}', CAST(_d{i} AS DOUBLE)" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, distinct_estimate)")


def key_uniqueness(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Rows against distinct key tuples; tuples with NULLs count, fields compare one by one."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in key])).alias("distinct_keys"),
    )
    return stats.select(
        F.lit(name).alias("candidate"), "rows", "distinct_keys",
        (F.col("rows") == F.col("distinct_keys")).alias("is_unique"),
    )
