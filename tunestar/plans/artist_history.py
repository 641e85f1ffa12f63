"""Every version of an artist's details with the time it was valid, and the plays under each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import utc_date
from tunestar.operators.filters import filter_timed_plays
from tunestar.operators.nearest import nearest_earlier
from tunestar.operators.winners import last_per_key
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.jobs import new_namespace
from tunestar.plans.star import ARTIST_RENAMES, catalog_order
from tunestar.schemas import TableSpec
from tunestar.session import work_dir
from tunestar.sinks.tables import create_table, rewrite_table

DETAILS = ("name", "location", "latitude", "longitude")
ARTIST_VERSIONS = TableSpec(
    "artist_versions",
    "artist_id string, valid_from timestamp, valid_to timestamp, name string, location string, "
    "latitude double, longitude double",
    ("artist_id", "valid_from"),
)
# Microseconds; one task sorts an artist's rows of one hour at most.
HOUR = 3_600_000_000


def delivered_details(catalog: DataFrame) -> DataFrame:
    """Artist details by time of delivery; of an artist's records with the same time the last one counts."""
    named = catalog.where("artist_id is not null and file_modified is not null").select(
        "*", *[F.col(a).alias(b) for a, b in ARTIST_RENAMES if a != b]
    )
    rows = last_per_key(named, ["artist_id", "file_modified"], catalog_order(catalog), DETAILS)
    return rows.withColumnRenamed("file_modified", "valid_from")


def artist_versions(rows: DataFrame) -> DataFrame:
    """Runs of equal details, each valid until the next begins; ``rows`` has one row per artist and time.

    Versions are such rows themselves, so versions and new rows together give the new versions.
    """
    details = F.struct(*DETAILS)
    timed = rows.select("artist_id", "valid_from", *DETAILS, F.unix_micros("valid_from").alias("at"))
    before = nearest_earlier(timed, ["artist_id"], "at", details, "before", HOUR)
    starts = before.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(details)).drop("before")
    back = starts.withColumn("back", -F.col("at"))
    ends = nearest_earlier(back, ["artist_id"], "back", F.col("valid_from"), "valid_to", HOUR)
    return ends.select(*ARTIST_VERSIONS.columns)


def load_versions(spark: SparkSession, table: str, batch: DataFrame, folder: str) -> None:
    """Add delivered details to the stored history, creating it if missing.

    A changed artist's current version ends and another begins; details that an artist already had at that
    time change nothing, so a delivery can be loaded again.  Deliveries come in order of their time.
    ``folder`` must not exist yet and becomes the table's.
    """
    create_table(spark, table, ARTIST_VERSIONS.ddl)
    stored = spark.table(table).select("artist_id", "valid_from", *DETAILS)
    new = batch.select(*stored.columns).join(stored, ["artist_id", "valid_from"], "left_anti")
    rewrite_table(spark, table, artist_versions(stored.unionByName(new)), folder)


def load_versions_daily(spark: SparkSession, table: str, catalog: DataFrame, folder: str) -> None:
    """Load the catalog's deliveries into the stored history day by day."""
    delivered_details(catalog).withColumn("day", utc_date("valid_from").cast("string")).repartition(
        "day", "artist_id"
    ).write.partitionBy("day").parquet(f"{folder}/deliveries")
    deliveries = spark.read.schema(f"{ARTIST_VERSIONS.ddl}, day string").parquet(f"{folder}/deliveries")
    for day, in deliveries.select("day").distinct().orderBy("day").collect():
        load_versions(spark, table, deliveries.where(F.col("day") == day), f"{folder}/versions-{uuid.uuid4().hex}")


def plays_by_version(versions: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The versions with the plays that fell into each; a play counts once per artist it matches.

    A play matches an artist by title, artist name and length, whenever the song was delivered.  Plays of one
    song at one moment are added up first.
    """
    songs = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"), "artist_id"
    ).dropna().distinct()
    played = filter_timed_plays(log).groupBy("song", "artist", "length", "ts").agg(F.count(F.lit(1)).alias("n"))
    matched = played.join(songs, ["song", "artist", "length"]).groupBy(
        "artist_id", (F.col("ts") * 1000).alias("at")
    ).agg(F.sum("n").alias("n"))
    starts = versions.select("artist_id", F.unix_micros("valid_from").alias("at"), F.lit(0).cast("bigint").alias("n"),
                             "valid_from")
    events = matched.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(starts)
    current = nearest_earlier(events, ["artist_id"], "at", F.col("valid_from"), "version", HOUR, same_time=True)
    counts = current.where("version is not null").groupBy("artist_id", F.col("version").alias("valid_from")).agg(
        F.sum("n").alias("plays")
    )
    return versions.join(counts, ["artist_id", "valid_from"]).select(*ARTIST_VERSIONS.columns, "plays")


def artist_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The artists' history loaded day by day, with the plays under each version."""
    namespace, _ = new_namespace(spark, "artist_history")
    catalog, table = load_catalog(spark, root), f"{namespace}.{ARTIST_VERSIONS.name}"
    load_versions_daily(spark, table, catalog, work_dir(spark, "artist_history_versions"))
    return plays_by_version(spark.table(table), load_log(spark, root), catalog)


# --- SQL statement of the same result ------------------------------------------------------------

ARTIST_DIMENSION_HISTORY_SQL = """
WITH delivered AS (
  SELECT artist_id, file_modified, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
    artist_longitude AS longitude
  FROM song_catalog WHERE artist_id IS NOT NULL AND file_modified IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id, file_modified ORDER BY source_file DESC NULLS LAST,
    num_songs DESC NULLS LAST, artist_latitude DESC NULLS LAST, artist_longitude DESC NULLS LAST,
    artist_location DESC NULLS LAST, artist_name DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM delivered WINDOW w AS (PARTITION BY artist_id ORDER BY file_modified)
  QUALIFY row_number() OVER w = 1 OR row(name, location, latitude, longitude)
    IS DISTINCT FROM lag(row(name, location, latitude, longitude)) OVER w),
versions AS (
  SELECT artist_id, file_modified AS valid_from,
    lead(file_modified) OVER (PARTITION BY artist_id ORDER BY file_modified) AS valid_to,
    name, location, latitude, longitude FROM starts),
songs AS (SELECT DISTINCT artist_id, title, artist_name, duration FROM song_catalog),
plays AS (
  SELECT artist_id, make_timestamptz(ts * 1000) AS played FROM listen_events JOIN songs
    ON song = title AND artist = artist_name AND length = duration WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT v.*, (SELECT count(*) FROM plays p WHERE p.artist_id = v.artist_id AND played >= valid_from
  AND (valid_to IS NULL OR played < valid_to)) AS plays FROM versions v
"""
