"""Declared schemas of the raw inputs and of the staging, star and lookup tables.

Declaring schemas up front skips inference scans and makes type drift fail loudly instead of
silently changing column types between runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw song catalog record: one JSON object per file, field names as delivered.
CATALOG_FIELDS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
)
CATALOG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Raw activity log event: JSON lines, eighteen fields in this order.
LOG_FIELDS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)
LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# Columns of the daily event CSV export, in file order (all text as read).
CSV_EVENT_FIELDS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
)
CSV_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_EVENT_FIELDS])

# Numeric fields of the CSV export and the type each one parses to.
CSV_NUMERIC_TYPES = {
    "itemInSession": "bigint", "length": "double", "registration": "double",
    "sessionId": "bigint", "status": "bigint", "ts": "bigint", "userId": "bigint",
}

# The compact, typed event extract: raw CSV field -> (column name, type).
COMPACT_EXTRACT = (
    ("artist", "artist", "string"),
    ("firstName", "first_name", "string"),
    ("gender", "gender", "string"),
    ("itemInSession", "item_in_session", "bigint"),
    ("lastName", "last_name", "string"),
    ("length", "length", "double"),
    ("level", "level", "string"),
    ("location", "location", "string"),
    ("sessionId", "session_id", "bigint"),
    ("song", "song", "string"),
    ("userId", "user_id", "bigint"),
)

_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def struct_from_ddl(ddl: str) -> T.StructType:
    """Build a StructType from a flat ``name type, name type`` column list of simple types."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind]))
    return T.StructType(fields)


COMPACT_SCHEMA = struct_from_ddl(", ".join(f"{name} {kind}" for _, name, kind in COMPACT_EXTRACT))

# Log field -> staging column name; the i-th field fills the i-th staging column.
LOG_STAGING_NAMES = (
    ("artist", "artist"), ("auth", "auth"), ("firstName", "first_name"), ("gender", "gender"),
    ("itemInSession", "item_in_session"), ("lastName", "last_name"), ("length", "length"),
    ("level", "level"), ("location", "location"), ("method", "method"), ("page", "page"),
    ("registration", "registration"), ("sessionId", "session_id"), ("song", "song"),
    ("status", "status"), ("ts", "ts"), ("userAgent", "user_agent"), ("userId", "user_id"),
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared columns (DDL) and declared key."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return struct_from_ddl(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGING_EVENTS = TableSpec(
    "staging_events",
    "artist string, auth string, first_name string, gender string, item_in_session int, "
    "last_name string, length double, level string, location string, method string, page string, "
    "registration double, session_id string, song string, status int, ts bigint, "
    "user_agent string, user_id string",
)
STAGING_SONGS = TableSpec(
    "staging_songs",
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, "
    "year int",
)
SONGPLAYS_HASHED = TableSpec(
    "songplays",
    "songplay_id string, start_time timestamp_ntz, user_id string, level string, song_id string, "
    "artist_id string, session_id string, location string, user_agent string",
    ("songplay_id",),
)
USERS = TableSpec(
    "users", "user_id string, first_name string, last_name string, gender string, level string",
    ("user_id",),
)
SONGS = TableSpec(
    "songs", "song_id string, title string, artist_id string, year int, duration double",
    ("song_id",),
)
ARTISTS = TableSpec(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
    ("artist_id",),
)
TIME = TableSpec(
    "time",
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    ("start_time",),
)

# Staging, fact and dimension tables of the scheduled warehouse load, in creation order.
WAREHOUSE_SPECS = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS_HASHED, USERS, SONGS, ARTISTS, TIME)
