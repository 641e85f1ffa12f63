"""Profiling and data-quality queries over the inputs and the built star tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import profiling, quality
from tunestar.operators.filters import filter_plays
from tunestar.operators.matching import match_left
from tunestar.plans.inputs import load_catalog, load_event_csv, load_log, load_prices
from tunestar.plans.star import (
    build_artists_distinct,
    build_songplays_hashed,
    build_songs_distinct,
    build_time_distinct,
    build_users_plays,
)

# Declared widths of the warehouse columns, in UTF-8 bytes.
WAREHOUSE_WIDTHS = {
    "gender": 1, "level": 4, "sessionId": 55, "song": 256, "artist": 256, "location": 256,
    "userAgent": 256,
}

# Candidate keys of the event data: (table, key columns).
KEY_CANDIDATES = (
    ("listen_events", ("sessionId", "itemInSession")),
    ("listen_events", ("userId", "sessionId", "itemInSession")),
    ("listen_events", ("song", "userId")),
    ("event_csv_rows", ("sessionId", "itemInSession")),
)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each input table, repeats and all-NULL rows included."""
    return profiling.count_rows({
        "song_catalog": load_catalog(spark, root),
        "listen_events": load_log(spark, root),
        "event_csv_rows": load_event_csv(spark, root),
        "daily_prices": load_prices(spark, root),
    })


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values and NULL count of every activity log column."""
    return profiling.column_cardinality(load_log(spark, root))


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL values of every activity log column, for profiling at scale."""
    return profiling.approx_column_cardinality(load_log(spark, root))


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct key tuples against rows for the candidate keys of the event data."""
    tables = {"listen_events": load_log(spark, root), "event_csv_rows": load_event_csv(spark, root)}
    return profiling._union([
        profiling.key_uniqueness(tables[t], cols, f"{t}:{','.join(cols)}") for t, cols in KEY_CANDIDATES
    ])


def source_file_count(spark: SparkSession, root: str) -> DataFrame:
    """Per input: distinct source files and rows, a completeness check of a load."""
    inputs = {
        "song_catalog": load_catalog(spark, root),
        "listen_events": load_log(spark, root),
        "event_csv_rows": load_event_csv(spark, root),
    }
    return profiling._union([
        df.agg(F.count_distinct("source_file").alias("file_count"), F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("input"), "file_count", "row_count")
        for name, df in inputs.items()
    ])


def catalog_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Song ids delivered in more than one catalog record, and how much the records disagree.

    Per song id: records, distinct titles, durations and years among them, and the first and last
    delivery time, to decide which record a first-wins or last-wins load keeps.
    """
    catalog = load_catalog(spark, root).where(F.col("song_id").isNotNull())
    per_song = catalog.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("duration").alias("durations"),
        F.count_distinct("year").alias("years"),
        F.min("file_modified").alias("first_delivered"),
        F.max("file_modified").alias("last_delivered"),
    )
    return per_song.where(F.col("records") > 1)


# Check queries over views named by placeholders, each failing when its first value equals 0.
RULE_CHECKS = (
    ("songs_count", "SELECT count(*) FROM {songs}"),
    ("plays_count", "SELECT count(*) FROM {log} WHERE page = 'NextSong'"),
    ("future_year", "SELECT max(year) FROM {catalog} WHERE year > 3000"),
    ("blank_song_ids", "SELECT count(*) FROM {catalog} WHERE song_id = '' GROUP BY song_id"),
)


def check_rule_queries(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Run the configured check queries; with ``strict`` the first failed check raises."""
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    suffix = uuid.uuid4().hex[:8]
    views = {"songs": build_songs_distinct(catalog), "log": log, "catalog": catalog}
    names = {}
    for key, df in views.items():
        names[key] = f"check_{key}_{suffix}"
        df.createOrReplaceTempView(names[key])
    checks = [(n, q.format(**names)) for n, q in RULE_CHECKS]
    report = quality.check_queries(spark, checks, [0] * len(checks))
    return quality.enforce(report, strict)


def _lake_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    return {
        "songs_dim_distinct": build_songs_distinct(catalog),
        "artists_dim_distinct": build_artists_distinct(catalog),
        "users_dim_plays": build_users_plays(log),
        "time_dim_distinct": build_time_distinct(log),
        # The numbering does not change the row count, so the unnumbered fact is counted.
        "songplays_lake": match_left(filter_plays(log), catalog),
    }


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each lake table and whether it is non-empty."""
    return quality.check_not_empty(_lake_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in the columns the warehouse schema requires."""
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    return quality.check_not_null({
        "songplays_hashed": (build_songplays_hashed(log, catalog), ["start_time", "user_id", "level", "session_id"]),
        "songs_dim_distinct": (build_songs_distinct(catalog), ["song_id", "title", "artist_id", "year", "duration"]),
        "artists_dim_distinct": (build_artists_distinct(catalog), ["artist_id", "name"]),
        "users_dim_plays": (build_users_plays(log), ["user_id", "level"]),
    })


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of the built tables that repeat or are NULL."""
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    return quality.check_primary_key({
        "songs_dim_distinct": (build_songs_distinct(catalog), "song_id"),
        "artists_dim_distinct": (build_artists_distinct(catalog), "artist_id"),
        "users_dim_plays": (build_users_plays(log), "user_id"),
        "songplays_hashed": (build_songplays_hashed(log, catalog), "songplay_id"),
    })


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact references to songs, artists and users that name no dimension row."""
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    fact = match_left(filter_plays(log), catalog).select(F.col("userId").alias("user_id"), "song_id", "artist_id")
    return quality.check_foreign_key(fact, {
        "song_id": ("song_id", build_songs_distinct(catalog), "song_id"),
        "artist_id": ("artist_id", build_artists_distinct(catalog), "artist_id"),
        "user_id": ("user_id", build_users_plays(log), "user_id"),
    })


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Values wider than the warehouse's declared widths, in UTF-8 bytes."""
    return quality.check_length(load_log(spark, root), WAREHOUSE_WIDTHS)


# --- SQL statements of the same results, for checking --------------------------------------------

TABLE_ROW_COUNTS_SQL = """
SELECT 'song_catalog' AS table_name, count(*) AS row_count FROM song_catalog
UNION ALL SELECT 'listen_events', count(*) FROM listen_events
UNION ALL SELECT 'event_csv_rows', count(*) FROM event_csv_rows
UNION ALL SELECT 'daily_prices', count(*) FROM daily_prices
"""

_LOG_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId", "source_file",
)

COLUMN_CARDINALITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM listen_events"
    for c in _LOG_COLUMNS
)

KEY_UNIQUENESS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}:{','.join(cols)}' AS candidate, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(cols)}{',' if len(cols) == 1 else ''})) AS distinct_keys, "
    f"count(*) = count(DISTINCT ({', '.join(cols)})) AS is_unique FROM {t}"
    for t, cols in KEY_CANDIDATES
)

SOURCE_FILE_COUNT_SQL = """
SELECT 'song_catalog' AS input, count(DISTINCT source_file) AS file_count, count(*) AS row_count
FROM song_catalog
UNION ALL SELECT 'listen_events', count(DISTINCT source_file), count(*) FROM listen_events
UNION ALL SELECT 'event_csv_rows', count(DISTINCT source_file), count(*) FROM event_csv_rows
"""

CHECK_RULE_QUERIES_SQL = """
SELECT 'songs_count' AS check_name, count(*) AS observed, count(*) <> 0 AS passed
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL
SELECT 'plays_count', count(*), count(*) <> 0 FROM listen_events WHERE page = 'NextSong'
UNION ALL
SELECT 'future_year', max(year), max(year) IS DISTINCT FROM 0 FROM song_catalog WHERE year > 3000
UNION ALL
SELECT 'blank_song_ids', (SELECT count(*) FROM song_catalog WHERE song_id = '' GROUP BY song_id),
  coalesce((SELECT count(*) <> 0 FROM song_catalog WHERE song_id = '' GROUP BY song_id), false)
"""

_PLAYS_LEFT = """FROM listen_events p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'"""

CHECK_NOT_EMPTY_SQL = f"""
SELECT 'songs_dim_distinct' AS table_name, count(*) AS row_count, count(*) > 0 AS passed
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists_dim_distinct', count(*), count(*) > 0 FROM (SELECT DISTINCT artist_id,
  artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'users_dim_plays', count(*), count(*) > 0 FROM (SELECT DISTINCT userId, firstName,
  lastName, gender, level FROM listen_events WHERE page = 'NextSong')
UNION ALL SELECT 'time_dim_distinct', count(*), count(*) > 0 FROM (SELECT DISTINCT ts FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL)
UNION ALL SELECT 'songplays_lake', count(*), count(*) > 0 {_PLAYS_LEFT}
"""

CHECK_LENGTH_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE octet_length(encode(CAST({c} AS VARCHAR))) > {n})"
    f" AS too_long, count(*) FILTER (WHERE octet_length(encode(CAST({c} AS VARCHAR))) > {n}) = 0 AS passed"
    f" FROM listen_events"
    for c, n in WAREHOUSE_WIDTHS.items()
)

CHECK_FOREIGN_KEY_SQL = f"""
WITH f AS (SELECT p.userId AS user_id, c.song_id, c.artist_id {_PLAYS_LEFT})
SELECT 'song_id' AS reference, count(*) AS orphans, count(*) = 0 AS passed FROM f
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL)
UNION ALL SELECT 'artist_id', count(*), count(*) = 0 FROM f WHERE artist_id IS NOT NULL
  AND artist_id NOT IN (SELECT artist_id FROM song_catalog WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'user_id', count(*), count(*) = 0 FROM f WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT userId FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'songs_dim_distinct' AS table_name, song_id AS key_value, count(*) AS occurrences
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
GROUP BY song_id HAVING count(*) > 1 OR song_id IS NULL
UNION ALL
SELECT 'artists_dim_distinct', artist_id, count(*) FROM (SELECT DISTINCT artist_id, artist_name,
  artist_location, artist_latitude, artist_longitude FROM song_catalog)
GROUP BY artist_id HAVING count(*) > 1 OR artist_id IS NULL
UNION ALL
SELECT 'users_dim_plays', userId, count(*) FROM (SELECT DISTINCT userId, firstName, lastName,
  gender, level FROM listen_events WHERE page = 'NextSong')
GROUP BY userId HAVING count(*) > 1 OR userId IS NULL
UNION ALL
SELECT 'songplays_hashed', k, count(*) FROM (
  SELECT md5(CAST(p.sessionId AS VARCHAR)
    || strftime(make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')) AS k
  FROM listen_events p LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  WHERE p.page = 'NextSong')
GROUP BY k HAVING count(*) > 1 OR k IS NULL
"""

CHECK_NOT_NULL_SQL = f"""
WITH f AS (SELECT make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000) AS start_time,
             p.userId AS user_id, p.level, p.sessionId AS session_id {_PLAYS_LEFT}),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog),
u AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events
      WHERE page = 'NextSong')
SELECT t AS table_name, c AS column_name, n AS null_count, n = 0 AS passed FROM (
  SELECT 'songplays_hashed' AS t, 'start_time' AS c, count(*) FILTER (WHERE start_time IS NULL) AS n FROM f
  UNION ALL SELECT 'songplays_hashed', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f
  UNION ALL SELECT 'songplays_hashed', 'level', count(*) FILTER (WHERE level IS NULL) FROM f
  UNION ALL SELECT 'songplays_hashed', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM f
  UNION ALL SELECT 'songs_dim_distinct', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
  UNION ALL SELECT 'songs_dim_distinct', 'title', count(*) FILTER (WHERE title IS NULL) FROM s
  UNION ALL SELECT 'songs_dim_distinct', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM s
  UNION ALL SELECT 'songs_dim_distinct', 'year', count(*) FILTER (WHERE year IS NULL) FROM s
  UNION ALL SELECT 'songs_dim_distinct', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM s
  UNION ALL SELECT 'artists_dim_distinct', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'artists_dim_distinct', 'name', count(*) FILTER (WHERE artist_name IS NULL) FROM a
  UNION ALL SELECT 'users_dim_plays', 'user_id', count(*) FILTER (WHERE userId IS NULL) FROM u
  UNION ALL SELECT 'users_dim_plays', 'level', count(*) FILTER (WHERE level IS NULL) FROM u)
"""

CATALOG_REDELIVERIES_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT title) AS titles,
  count(DISTINCT duration) AS durations, count(DISTINCT year) AS years,
  min(file_modified) AS first_delivered, max(file_modified) AS last_delivered
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
"""
