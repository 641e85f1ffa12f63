"""Small table-shaping operators: renaming projections, typed casts, distinct rows, unions, limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Pick columns and rename them: ``{source: target}`` or ``[(source, target), ...]`` in order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(a).alias(b) for a, b in pairs])


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types by name.

    Under ANSI mode a value that does not fit (such as '' as an integer) fails the query.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct over ``cols`` (all columns by default); NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str] = ()) -> DataFrame:
    """``n`` rows: the first ``n`` in ``order`` when given (a distributed top-n), else any ``n``."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
