"""Dense row numbering without a single-task global window.

``row_number().over(Window.orderBy(...))`` moves every row to one task.  Instead rows are
range-partitioned on the order key and sorted inside each partition, materialized once with a
reliable checkpoint (range bounds are sampled, so the partitioning must not be recomputed), then
each row's number is its position in its partition plus the count of all rows in earlier
partitions.  The per-partition counts table has one row per partition (per group and partition when
numbering within groups), so it is tiny next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import checkpoint_root

_PART, _POS, _MID, _TIE = "_n_part", "_n_pos", "_n_mid", "_n_tie"


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def dense_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_id",
    start: int = 1,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` ascending in ``order`` (NULLs first).

    With ``group_by`` the numbering restarts in each group.  Rows tied on every order column take
    consecutive numbers in an arbitrary order.  No group is ever gathered into one task: a group
    larger than a partition simply spans several partitions.
    """
    group_by = list(group_by)
    # A per-row tiebreaker makes every sort key unique, so even a huge group of identical rows
    # is split over several range partitions instead of landing in one.
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort_cols = [_asc(g) for g in group_by] + [_asc(c) for c in order] + [F.col(_TIE)]
    ranged = (
        tagged.repartitionByRange(_partitions(df, num_partitions), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    # Fix the sampled range bounds and the in-partition positions before counting.
    checkpoint_root(df.sparkSession)
    fixed = ranged.checkpoint(eager=True)
    fixed = fixed.withColumn(_PART, F.shiftright(F.col(_MID), 33)).withColumn(
        _POS, F.col(_MID) - F.shiftleft(F.col(_PART), 33)
    )
    counts = fixed.groupBy(_PART, *group_by).agg(
        F.count(F.lit(1)).alias("_n_rows"), F.min(_POS).alias("_n_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_n_offset", F.coalesce(F.sum("_n_rows").over(earlier), F.lit(0)).cast("long")
    ).drop("_n_rows")
    if not group_by:
        # One row per partition: a size bound known before running, safe to broadcast.
        offsets = F.broadcast(offsets)
    # Rows without a group are a group of their own, so the join must match NULL with NULL.
    keys = [_PART, *group_by]
    offsets = offsets.withColumnsRenamed({k: f"_n_key{i}" for i, k in enumerate(keys)})
    same = [fixed[k].eqNullSafe(offsets[f"_n_key{i}"]) for i, k in enumerate(keys)]
    numbered = fixed.join(offsets, same).drop(*[f"_n_key{i}" for i in range(len(keys))])
    return numbered.withColumn(
        name, (F.col("_n_offset") + F.col(_POS) - F.col("_n_first") + F.lit(start)).cast("long")
    ).drop(_MID, _PART, _POS, _TIE, "_n_first", "_n_offset")


def file_row_ordinal(
    df: DataFrame,
    file_col: str,
    order: Sequence[Column | str],
    name: str = "row_ordinal",
) -> DataFrame:
    """Zero-based position of each record within its source file, in ``order``."""
    return dense_row_numbers(df, order, name=name, start=0, group_by=[file_col])


def raw_record_ordinal(scan: DataFrame, name: str = "row_ordinal") -> DataFrame:
    """Zero-based position of each record within its file, for a DataFrame straight off a file scan.

    File scans expose no row index for text formats, so the position comes from the file path,
    the split's start offset and an id taken right at the scan (ascending within each split);
    together they order a file's records even when the file is split over several tasks.
    """
    tagged = scan.withColumn("_o_file", F.col("_metadata.file_path")).withColumn(
        "_o_block", F.col("_metadata.file_block_start")
    ).withColumn("_o_id", F.monotonically_increasing_id())
    numbered = dense_row_numbers(tagged, ["_o_block", "_o_id"], name=name, start=0, group_by=["_o_file"])
    return numbered.drop("_o_file", "_o_block", "_o_id")
