"""Staging queries: raw records into typed staging tables, and arrival order within source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.numbering import file_row_ordinal
from tunestar.plans.inputs import LOG_TABLE, conform, load_catalog, load_log
from tunestar.plans.jobs import stage_catalog, stage_log
from tunestar.schemas import STAGING_EVENTS, STAGING_SONGS
from tunestar.session import read_table, work_dir
from tunestar.sinks.tables import create_table, ensure_namespace, replace_rows


def _staging_table(spark: SparkSession, name: str, spec) -> str:
    out = work_dir(spark, name)
    namespace = f"{name}_{out.rsplit('-', 1)[-1]}"
    ensure_namespace(spark, namespace, out)
    table = f"{namespace}.{spec.name}"
    create_table(spark, table, spec.ddl)
    return table


def catalog_stage(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records bulk-loaded by field name into the staging table (loaded twice: one copy)."""
    table = _staging_table(spark, "catalog_stage", STAGING_SONGS)
    batch = stage_catalog(load_catalog(spark, root))
    replace_rows(spark, table, batch)
    replace_rows(spark, table, batch)
    return spark.table(table)


def log_stage_renamed(spark: SparkSession, root: str) -> DataFrame:
    """Log rows bulk-loaded field by field into the snake_case staging table."""
    table = _staging_table(spark, "log_stage", STAGING_EVENTS)
    batch = stage_log(load_log(spark, root))
    replace_rows(spark, table, batch)
    replace_rows(spark, table, batch)
    return spark.table(table)


def source_row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each log record's zero-based position within its source file.

    Records keep the order in which they were stored: the storage file and the row index inside
    it.  Numbering is range-partitioned, so one very large source file is spread over many tasks.
    """
    raw = read_table(spark, root, "listen_events")
    stored = conform(raw, LOG_TABLE).withColumn("_store_file", F.col("_metadata.file_path")).withColumn(
        "_store_row", F.col("_metadata.row_index")
    )
    numbered = file_row_ordinal(stored, "source_file", ["_store_file", "_store_row"], name="row_ordinal")
    return numbered.select("source_file", "row_ordinal", "sessionId", "itemInSession", "ts", "userId", "page")


# --- SQL statements of the same results, for checking --------------------------------------------

CATALOG_STAGE_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
  song_id, title, duration, year FROM song_catalog
"""

LOG_STAGE_RENAMED_SQL = """
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INT) AS item_in_session,
  lastName AS last_name, length, level, location, method, page, registration,
  CAST(sessionId AS VARCHAR) AS session_id, song, CAST(status AS INT) AS status, ts,
  userAgent AS user_agent, userId AS user_id
FROM listen_events
"""
