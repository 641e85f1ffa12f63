"""Star-schema builders: the ``songplays`` fact and the ``songs``, ``artists``, ``users`` and
``time`` dimensions, in the variants the different load styles need.

Builders take DataFrames and return DataFrames; the functions at the bottom that take
``(spark, root)`` read the input tables below ``root`` and return one built table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    hash_key,
)
from tunestar.operators.filters import filter_plays, filter_timed_plays, filter_user_plays
from tunestar.operators.matching import match_first, match_inner, match_left
from tunestar.operators.numbering import dense_row_numbers
from tunestar.operators.winners import arrival_order, first_and_last, pick_per_key
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.profiles import PROFILES, Profile

SONG_COLS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_RENAMES = (
    ("artist_id", "artist_id"), ("artist_name", "name"), ("artist_location", "location"),
    ("artist_latitude", "latitude"), ("artist_longitude", "longitude"),
)
USER_RENAMES = (
    ("userId", "user_id"), ("firstName", "first_name"), ("lastName", "last_name"),
    ("gender", "gender"), ("level", "level"),
)
FACT_COLS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")


def _renamed(df: DataFrame, pairs) -> DataFrame:
    return df.select(*[F.col(a).alias(b) for a, b in pairs])


def catalog_order(catalog: DataFrame):
    """Arrival order of catalog records: file time, file path, then the whole record."""
    return arrival_order(catalog, ["file_modified", "source_file"])


def log_order(log: DataFrame):
    """Arrival order of log events: file path, event time, then the whole event."""
    return arrival_order(log, ["source_file", "ts"])


# --- songs -------------------------------------------------------------------------------------

def build_songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct song rows; a song id delivered with any differing value appears twice."""
    return catalog.select(*SONG_COLS).distinct()


def build_songs_first(catalog: DataFrame) -> DataFrame:
    """One row per song id: its earliest delivered record."""
    rows = catalog.where(F.col("song_id").isNotNull())
    return pick_per_key(rows, ["song_id"], catalog_order(rows), first=SONG_COLS[1:])


# --- artists -----------------------------------------------------------------------------------

def build_artists_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows; an artist with conflicting records appears several times."""
    return _renamed(catalog, ARTIST_RENAMES).distinct()


def build_artists_last(catalog: DataFrame) -> DataFrame:
    """One row per artist id: every column from its latest record, NULLs included."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    picked = pick_per_key(rows, ["artist_id"], catalog_order(rows), last=[a for a, _ in ARTIST_RENAMES[1:]])
    return _renamed(picked, ARTIST_RENAMES)


# --- users -------------------------------------------------------------------------------------

def build_users_distinct(events: DataFrame) -> DataFrame:
    """Distinct user rows of the given events."""
    return _renamed(events, USER_RENAMES).distinct()


def build_users_plays(log: DataFrame) -> DataFrame:
    """Distinct user rows seen on plays."""
    return build_users_distinct(filter_plays(log))


def build_users_upsert(log: DataFrame) -> DataFrame:
    """One row per integer user id: first name as first seen, other attributes as last seen."""
    plays = first_and_last(filter_user_plays(log), "userId", "source_file", "ts")
    picked = pick_per_key(
        plays.withColumn("_user", F.col("userId").try_cast("bigint")).where(F.col("_user").isNotNull()),
        ["_user"],
        log_order(plays),
        first=["firstName"],
        last=["lastName", "gender", "level"],
    )
    return picked.select(
        F.col("_user").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )


# --- time --------------------------------------------------------------------------------------

def time_parts(df: DataFrame, start_col: str = "start_time", weekday: str = "sunday1") -> DataFrame:
    """``start_time`` with hour, day, ISO week, month, year and weekday."""
    return df.select(F.col(start_col).alias("start_time"), *calendar_parts(start_col, weekday))


def build_time_distinct(log: DataFrame) -> DataFrame:
    """Distinct play times (milliseconds kept) with calendar parts, weekday Sunday = 1."""
    starts = filter_timed_plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return time_parts(starts)


def build_time_per_play(log: DataFrame) -> DataFrame:
    """One numbered row per play, repeated times kept, weekday Monday = 0."""
    plays = filter_timed_plays(log).select("ts", "source_file", "sessionId", "itemInSession")
    numbered = dense_row_numbers(
        plays, ["ts", "source_file", "sessionId", "itemInSession"], name="time_id"
    )
    start = epoch_ms_to_timestamp("ts")
    return numbered.select("time_id", start.alias("start_time"), *calendar_parts(start, "monday0"))


def build_time_from_fact(fact: DataFrame, weekday: str = "sunday0") -> DataFrame:
    """One row per fact row with a start time, with calendar parts."""
    return time_parts(fact.where(F.col("start_time").isNotNull()), weekday=weekday)


# --- facts -------------------------------------------------------------------------------------

def _fact_select(df: DataFrame, start, session_type: str = "bigint", user_type: str = "string") -> list:
    return [
        start.alias("start_time"),
        F.col("userId").cast(user_type).alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast(session_type).alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def build_songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays left-matched to the catalog (fan-out kept), ids dense from 1.

    Numbered ascending in (start_time, source_file, song_id), NULLs first.
    """
    matched = match_left(filter_plays(log), catalog)
    rows = matched.select(*_fact_select(matched, epoch_ms_to_timestamp("ts")), "source_file")
    numbered = dense_row_numbers(rows, ["start_time", "source_file", "song_id"], name="songplay_id")
    return numbered.select(*FACT_COLS, "songplay_id")


def build_songplays_hashed(log: DataFrame, catalog: DataFrame, session_type: str = "string") -> DataFrame:
    """Plays left-matched to the catalog, whole-second times, MD5 key of session and second."""
    matched = match_left(filter_plays(log), catalog)
    start = epoch_ms_to_second("ts")
    rows = matched.select(*_fact_select(matched, start, session_type=session_type))
    keyed = rows.withColumn("songplay_id", hash_key(F.col("session_id"), F.col("start_time")))
    return keyed.select("songplay_id", *FACT_COLS)


def build_songplays_warehouse(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every log row (any page) inner-matched to the catalog, whole seconds, ids dense from 0."""
    matched = match_inner(log, catalog)
    rows = matched.select(
        *_fact_select(matched, epoch_ms_to_second("ts"), session_type="string"), "source_file"
    )
    numbered = dense_row_numbers(rows, ["start_time", "source_file", "song_id"], name="songplay_id", start=0)
    return numbered.select("songplay_id", *FACT_COLS)


def first_match_dimensions(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The song and artist dimension projections a one-hit lookup joins."""
    songs = catalog.select("song_id", "title", "artist_id", "duration").distinct()
    artists = catalog.select("artist_id", "artist_name").distinct()
    return songs, artists


def build_songplays_first_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play of an integer user id, at most one catalog hit, ids dense from 1."""
    songs, artists = first_match_dimensions(catalog)
    matched = match_first(filter_user_plays(log), songs, artists)
    rows = matched.select(
        *_fact_select(matched, epoch_ms_to_timestamp("ts"), user_type="bigint"),
        "source_file", "ts", "sessionId", "itemInSession",
    )
    numbered = dense_row_numbers(rows, ["source_file", "ts", "sessionId", "itemInSession"], name="songplay_id")
    return numbered.select("songplay_id", *FACT_COLS)


# --- one star schema per profile --------------------------------------------------------------

def build_star(catalog: DataFrame, log: DataFrame, profile: Profile | str = "lake") -> dict[str, DataFrame]:
    """The five star tables of one profile: songs, artists, users, time and songplays."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    songs = build_songs_first(catalog) if p.songs == "first" else build_songs_distinct(catalog)
    artists = build_artists_last(catalog) if p.artists == "last" else build_artists_distinct(catalog)
    users = {
        "plays": build_users_plays, "all_events": build_users_distinct, "upsert": build_users_upsert,
    }[p.users](log)
    fact = {
        "lake": build_songplays_lake, "first_match": build_songplays_first_match,
        "inner": build_songplays_warehouse, "hashed": build_songplays_hashed,
    }[p.fact](log, catalog)
    if p.time == "distinct":
        time = build_time_distinct(log)
    elif p.time == "per_play":
        time = build_time_per_play(log)
    elif p.fact == "inner":
        # The fact is numbered from 0 without gaps, so its numbers serve here too.
        number = (F.col("songplay_id") + 1).alias("time_id")
        time = fact.select(number, "start_time", *calendar_parts("start_time", p.weekday))
    else:
        time = build_time_from_fact(fact, weekday=p.weekday)
    return {"songs": songs, "artists": artists, "users": users, "time": time, "songplays": fact}


# --- queries over the input tables -------------------------------------------------------------

def songs_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as the distinct song rows of the catalog."""
    return build_songs_distinct(load_catalog(spark, root))


def songs_dim_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension with one row per song id, the first delivered record winning."""
    return build_songs_first(load_catalog(spark, root))


def artists_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as the distinct artist rows of the catalog."""
    return build_artists_distinct(load_catalog(spark, root))


def artists_dim_last(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension with one row per artist id, the last delivered record winning."""
    return build_artists_last(load_catalog(spark, root))


def users_dim_plays(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as the distinct user rows seen on plays."""
    return build_users_plays(load_log(spark, root))


def users_dim_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension from every logged event, logged-out ones included."""
    return build_users_distinct(load_log(spark, root))


def users_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: first name as first seen, other attributes as last seen."""
    return build_users_upsert(load_log(spark, root))


def time_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension as the distinct play times with their calendar parts."""
    return build_time_distinct(load_log(spark, root))


def time_dim_per_play(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension with one numbered row per play."""
    return build_time_per_play(load_log(spark, root))


def time_dim_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension derived from the hashed fact table, one row per fact row."""
    fact = build_songplays_hashed(load_log(spark, root), load_catalog(spark, root))
    return build_time_from_fact(fact)


def songplays_lake(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of plays with catalog ids, numbered densely from 1."""
    return build_songplays_lake(load_log(spark, root), load_catalog(spark, root))


def songplays_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of plays keyed by the MD5 of session and start second."""
    return build_songplays_hashed(load_log(spark, root), load_catalog(spark, root))


def songplays_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of inner-matched log rows, whole-second times, ids from 0."""
    return build_songplays_warehouse(load_log(spark, root), load_catalog(spark, root))


def songplays_first_match(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with exactly one row per play and integer user and session ids."""
    return build_songplays_first_match(load_log(spark, root), load_catalog(spark, root))


# --- SQL statements of the same results, for checking the builders -----------------------------
# DuckDB dialect over the input tables registered as views under their own names.

PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

SONGS_DIM_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"

SONGS_DIM_FIRST_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_modified NULLS FIRST,
    source_file NULLS FIRST, num_songs NULLS FIRST, artist_id NULLS FIRST,
    artist_latitude NULLS FIRST, artist_longitude NULLS FIRST, artist_location NULLS FIRST,
    artist_name NULLS FIRST, song_id NULLS FIRST, title NULLS FIRST, duration NULLS FIRST,
    year NULLS FIRST) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1
"""

ARTISTS_DIM_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
"""

ARTISTS_DIM_LAST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_modified DESC NULLS LAST,
    source_file DESC NULLS LAST, num_songs DESC NULLS LAST, artist_id DESC NULLS LAST,
    artist_latitude DESC NULLS LAST, artist_longitude DESC NULLS LAST,
    artist_location DESC NULLS LAST, artist_name DESC NULLS LAST, song_id DESC NULLS LAST,
    title DESC NULLS LAST, duration DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1
"""

USERS_DIM_PLAYS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

USERS_DIM_ALL_EVENTS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events
"""

_LOG_ORDER_ASC = """source_file NULLS FIRST, ts NULLS FIRST, artist NULLS FIRST, auth NULLS FIRST,
    firstName NULLS FIRST, gender NULLS FIRST, itemInSession NULLS FIRST, lastName NULLS FIRST,
    length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST,
    page NULLS FIRST, registration NULLS FIRST, sessionId NULLS FIRST, song NULLS FIRST,
    status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST"""

USERS_DIM_UPSERT_SQL = f"""
WITH plays AS (SELECT * FROM listen_events
               WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')),
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY {_LOG_ORDER_ASC}) AS first_rn,
  row_number() OVER (PARTITION BY CAST(userId AS BIGINT)
                     ORDER BY {_LOG_ORDER_ASC.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS last_rn
  FROM plays)
SELECT f.uid AS user_id, f.firstName AS first_name, l.lastName AS last_name, l.gender, l.level
FROM (SELECT CAST(userId AS BIGINT) AS uid, firstName FROM ranked WHERE first_rn = 1) f
JOIN (SELECT CAST(userId AS BIGINT) AS uid, lastName, gender, level FROM ranked WHERE last_rn = 1) l
  USING (uid)
"""

_TIME_PARTS_SQL = """hour(start_time)::INT AS hour, day(start_time)::INT AS day,
  weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
  year(start_time)::INT AS year"""

TIME_DIM_DISTINCT_SQL = f"""
SELECT start_time, {_TIME_PARTS_SQL}, (dayofweek(start_time) + 1)::INT AS weekday FROM (
  SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

TIME_DIM_PER_PLAY_SQL = f"""
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, source_file NULLS FIRST,
    sessionId NULLS FIRST, itemInSession NULLS FIRST) AS time_id,
  start_time, {_TIME_PARTS_SQL}, (isodow(start_time) - 1)::INT AS weekday
FROM (SELECT *, make_timestamp(ts * 1000) AS start_time FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

_MATCH_LEFT_SQL = """
FROM listen_events p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""

_SECOND_SQL = "make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000)"

SONGPLAYS_HASHED_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({_SECOND_SQL}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  {_SECOND_SQL} AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
  CAST(p.sessionId AS VARCHAR) AS session_id, p.location, p.userAgent AS user_agent
{_MATCH_LEFT_SQL}
"""

TIME_DIM_FROM_FACT_SQL = f"""
SELECT start_time, {_TIME_PARTS_SQL}, dayofweek(start_time)::INT AS weekday
FROM ({SONGPLAYS_HASHED_SQL}) WHERE start_time IS NOT NULL
"""

SONGPLAYS_LAKE_SQL = f"""
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, c.song_id,
  c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
  row_number() OVER (ORDER BY make_timestamp(p.ts * 1000) NULLS FIRST, p.source_file NULLS FIRST,
                     c.song_id NULLS FIRST) AS songplay_id
{_MATCH_LEFT_SQL}
"""

SONGPLAYS_WAREHOUSE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_SECOND_SQL} NULLS FIRST, p.source_file NULLS FIRST,
                          c.song_id NULLS FIRST) - 1 AS songplay_id,
  {_SECOND_SQL} AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
  CAST(p.sessionId AS VARCHAR) AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

_FIRST_MATCH_KEYS_SQL = """
SELECT s.title, a.artist_name, s.duration, min((s.song_id, s.artist_id)) AS best
FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalog) s
JOIN (SELECT DISTINCT artist_id, artist_name FROM song_catalog) a ON s.artist_id = a.artist_id
GROUP BY ALL
"""

SONGPLAYS_FIRST_MATCH_SQL = f"""
SELECT row_number() OVER (ORDER BY p.source_file NULLS FIRST, p.ts NULLS FIRST,
    p.sessionId NULLS FIRST, p.itemInSession NULLS FIRST) AS songplay_id,
  make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS BIGINT) AS user_id, p.level,
  k.best[1] AS song_id, k.best[2] AS artist_id, p.sessionId AS session_id, p.location,
  p.userAgent AS user_agent
FROM listen_events p LEFT JOIN ({_FIRST_MATCH_KEYS_SQL}) k
  ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
WHERE p.page = 'NextSong' AND regexp_full_match(p.userId, '[0-9]+')
"""
