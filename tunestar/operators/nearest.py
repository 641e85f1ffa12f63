"""The nearest earlier value in time, however many rows one key has.

``lag`` and ``last`` over a window per key sort all rows of a key in one task.  Here the window covers one
key and one short span of time; what earlier spans left behind comes from a table with one row per span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN, _LEFT, _BEFORE = "_t_span", "_t_left", "_t_before"


def nearest_earlier(
    df: DataFrame, keys: Sequence[str], time: str, value: Column, name: str, span: int, same_time: bool = False
) -> DataFrame:
    """Add ``name``: the non-NULL ``value`` of the row with the greatest smaller ``time`` of the same keys.

    ``time`` is a long and, like the keys, not NULL; ``span`` is how much of it one task may sort.  With
    ``same_time`` rows at the same time count as earlier.  Of rows that share a time at most one value
    should be set, or all the same.  Negate ``time`` to look ahead.
    """
    tagged = df.withColumn(_SPAN, F.floor(F.col(time) / span)).withColumn(name, value)
    ends = tagged.groupBy(*keys, _SPAN).agg(
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(time))).alias(_LEFT)
    )
    spans = Window.partitionBy(*keys).orderBy(_SPAN).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.withColumn(_BEFORE, F.last(_LEFT, ignorenulls=True).over(spans)).drop(_LEFT)
    inside = Window.partitionBy(*keys, _SPAN).orderBy(time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow if same_time else -1
    )
    near = tagged.withColumn(name, F.last(name, ignorenulls=True).over(inside))
    joined = near.join(before, [*keys, _SPAN], "left")
    return joined.withColumn(name, F.coalesce(name, _BEFORE)).select(*df.columns, name)
