"""Choosing one row per key by an explicit arrival order.

"First" and "last" always need a total order; ``dropDuplicates(key)`` keeps an arbitrary row and
is never used to choose a winner.  ``min_by``/``max_by`` over a struct of the order columns are
ordinary aggregates, so Spark combines them map-side before the shuffle and a hot key costs one
partial row per task, not one task holding all its rows.  Struct comparison puts NULL fields first,
and a winning row's NULL values are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.marks import flag_marked


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def arrival_order(df: DataFrame, leading: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Order struct: the ``leading`` columns, then every other column, compared left to right."""
    rest = [c for c in df.columns if c not in leading and c not in exclude]
    return F.struct(*_cols(list(leading) + rest))


def pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """One row per non-NULL-free key: ``first`` columns from the earliest row, ``last`` from the latest.

    Rows whose key has a NULL are kept as their own group; callers filter NULL keys when the table
    does not allow them.
    """
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*_cols(first)), order).alias("_w_first"))
    if last:
        aggs.append(F.max_by(F.struct(*_cols(last)), order).alias("_w_last"))
    picked = df.groupBy(*key).agg(*aggs)
    out = [F.col(k) for k in key]
    out += [F.col(f"_w_first.{c}").alias(c) for c in first]
    out += [F.col(f"_w_last.{c}").alias(c) for c in last]
    return picked.select(*out)


def first_per_key(df: DataFrame, key: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """The earliest row's ``cols`` per key."""
    return pick_per_key(df, key, order, first=cols)


def last_per_key(df: DataFrame, key: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """The latest row's ``cols`` per key."""
    return pick_per_key(df, key, order, last=cols)


def first_and_last(df: DataFrame, key: str, group: str, time: str) -> DataFrame:
    """Only rows that may be the earliest or the latest of their ``key`` in the order of ``group`` and ``time``.

    Choosing a winner sorts all columns of all rows in a task.  This finds each key's ends by plain numbers
    first and leaves few rows to choose from: those that tie for an end, and a few others.
    """
    at = F.coalesce(time, F.lit(-(1 << 63)))  # NULL comes first
    spans = df.groupBy(key, group).agg(F.min(at).alias("_low"), F.max(at).alias("_high"))
    ends = spans.groupBy(key).agg(
        F.min(F.struct(group, "_low")).alias("_first"), F.max(F.struct(group, "_high")).alias("_last")
    )
    marks = ends.select(F.explode(F.array(
        F.xxhash64(key, f"_first.{group}", "_first._low"), F.xxhash64(key, f"_last.{group}", "_last._high")
    )).alias("_end"))
    flagged = flag_marked(df.withColumn("_end", F.xxhash64(key, group, at)), "_end", marks, "_is_end")
    return flagged.where("_is_end").select(*df.columns)
