"""Catalog tables: namespaces, clustered (bucketed and sorted) tables and partitioned folders."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace (database) at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def sink_clustered(
    df: DataFrame,
    table: str,
    dist: Sequence[str],
    sort: Sequence[str],
    buckets: int = 16,
) -> None:
    """Store ``df`` as a table grouped into buckets by ``dist`` and sorted by ``sort`` in each file.

    An equality lookup on the bucket column reads one bucket, and the sort lets Parquet statistics
    skip row groups inside it.  Rows are rebalanced on the bucket column first, so most buckets are
    written as one file, while adaptive execution splits a partition holding a very hot key over
    several tasks (the bucket then has several files) instead of one task writing it all.
    """
    (
        df.hint("rebalance", *dist)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, *dist)
        .sortBy(*sort)
        .saveAsTable(table)
    )


def read_clustered(spark: SparkSession, table: str) -> DataFrame:
    """Read a clustered table so that equality filters on its bucket column prune buckets.

    Spark skips bucket pruning for plain scans unless automatic bucketed-scan selection is off, so
    it is switched off for the session.
    """
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(table)


def sink_partitioned(
    df: DataFrame,
    path: str,
    cols: Sequence[str],
    mode: str = "overwrite",
    within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> None:
    """Store ``df`` as Parquet under one folder per value of ``cols`` (such as year and month).

    Partition columns often have few values (a month can hold a large share of all rows), so rows
    are never hash-partitioned on them alone: with ``within`` columns, rows are range-partitioned
    on ``cols`` plus ``within`` so that a month spreads over many tasks that each write one file;
    without, every task sorts its own rows by ``cols`` and writes one file per folder it touches.
    """
    if within:
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(n, *[F.col(c) for c in list(cols) + list(within)])
    else:
        laid_out = df
    writer = laid_out.sortWithinPartitions(*cols).write.mode(mode)
    if mode == "overwrite":
        # Replace the whole folder, not only the partitions present in this write.
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy(*cols).parquet(path)


# --- namespace tables with load modes ------------------------------------------------------------

def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether a catalog table exists."""
    return spark.catalog.tableExists(table)


def create_table(spark: SparkSession, table: str, ddl: str) -> bool:
    """Create a Parquet table with the declared columns if missing; True when it was created.

    Each created table gets a folder of its own below its namespace, so a table can be dropped and made
    again also after :func:`rewrite_table` has pointed it elsewhere.
    """
    if table_exists(spark, table):
        return False
    namespace, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{folder}'")
    return True


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def append_rows(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Append a batch to a table by column position, keeping duplicates."""
    batch.write.insertInto(table)


def replace_rows(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Empty a table, then load the batch into it (every partition, whatever the session setting)."""
    batch.write.option("partitionOverwriteMode", "static").insertInto(table, overwrite=True)


def rewrite_table(spark: SparkSession, table: str, contents: DataFrame, folder: str) -> None:
    """Give a table new contents computed from its current ones.

    A table cannot be overwritten while the same query reads it, so the new contents are written
    to a fresh folder first and the table is then pointed at it; readers see the old or the new
    version, never a half-written one.  ``folder`` must be new for every attempt (a retried job
    writes a new version rather than over a half-written one).
    """
    contents.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")
