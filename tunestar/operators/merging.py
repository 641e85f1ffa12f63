"""Merge a batch into a table with one row per key, and tell what the batch did to each key.

Each column follows one of two rules: it keeps the first value that the key ever had, or it takes the
last.  All columns first is a load that ignores known keys, all columns last an upsert, and a mix of both
keeps, for example, a user's first name but takes their latest level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.winners import pick_per_key

CHANGE = "change"
NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def batch_winners(
    batch: DataFrame, key: Sequence[str], order: Column, keep: Sequence[str], take: Sequence[str]
) -> DataFrame:
    """One row per key without a NULL: ``keep`` columns from its first row, ``take`` columns from its last."""
    return pick_per_key(batch.dropna(subset=list(key)), key, order, first=keep, last=take)


def merge_by_key(target: DataFrame, winners: DataFrame, key: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The table's rows after the merge, with what happened to each key in column ``change``.

    Both sides hold each key once.  A key of the target keeps its ``keep`` columns, and all others come
    from ``winners``, NULLs included.  ``change`` is NULL for keys that the batch doesn't hold; otherwise it
    compares the row before and after, NULLs being equal.
    """
    values = [c for c in target.columns if c not in key]
    old = target.select(*key, F.struct(*values).alias("_old"))
    new = winners.select(*key, F.struct(*values).alias("_new"))
    both = old.join(new, list(key), "full_outer")
    known, loaded = F.col("_old").isNotNull(), F.col("_new").isNotNull()

    def value(column: str) -> Column:
        source = known if column in keep else ~loaded
        return F.when(source, F.col(f"_old.{column}")).otherwise(F.col(f"_new.{column}"))

    after = F.struct(*[value(c).alias(c) for c in values])
    change = F.when(loaded & ~known, NEW).when(
        loaded, F.when(after.eqNullSafe(F.col("_old")), UNCHANGED).otherwise(CHANGED)
    )
    return both.select(*key, change.alias(CHANGE), after.alias("_after")).select(
        *[c if c in key else F.col(f"_after.{c}").alias(c) for c in target.columns], CHANGE
    )
