"""Batch jobs that build and load the star schema, in the styles different teams run it:

* ``lake``: raw inputs to five Parquet folders, replaced on each run.
* ``relational``: key-constrained tables: first song row wins, last artist row wins, users keep
  their first first name, one catalog match per play, foreign keys enforced.
* ``warehouse``: both inputs staged as typed tables, then a set-based build with an inner match.
* ``pipeline``: one scheduled run per log day that appends the fact, merges artists, reloads the
  other dimensions and checks them; a backfill runs it day after day.

Each job writes its tables and returns their row counts (and check results) as a small report.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    hash_key,
    path_date,
)
from tunestar.operators import loads, quality
from tunestar.operators.filters import filter_user_plays
from tunestar.operators.matching import match_first
from tunestar.operators.numbering import dense_row_numbers
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.star import (
    ARTIST_RENAMES,
    build_artists_distinct,
    build_artists_last,
    build_songplays_hashed,
    build_songplays_lake,
    build_songs_distinct,
    build_songs_first,
    build_time_distinct,
    build_users_plays,
    build_users_upsert,
    time_parts,
)
from tunestar.schemas import (
    ARTISTS,
    LOG_FIELDS,
    SONGPLAYS_HASHED,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_SPECS,
    TableSpec,
)
from tunestar.session import work_dir
from tunestar.sinks.tables import (
    append_rows,
    create_table,
    drop_table,
    ensure_namespace,
    replace_rows,
    rewrite_table,
    sink_partitioned,
)
from tunestar.sources.staging import stage_by_name, stage_by_position

STAR_TABLES = ("songs", "artists", "users", "time", "songplays")


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def _count_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def new_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh namespace for one run, and its folder."""
    out = work_dir(spark, name)
    namespace = f"{name}_{out.rsplit('-', 1)[-1]}"
    ensure_namespace(spark, namespace, out)
    return namespace, out


# --- lake ----------------------------------------------------------------------------------------

def star_from_files(catalog: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Build the five lake tables below ``output``, replacing earlier runs; report their rows.

    The five writes are independent and run as concurrent jobs.  ``songplays`` is stored
    partitioned by year and month of its start time; its numbering already range-partitions rows
    by start time, so each task writes one or two month folders without another shuffle.
    """
    spark = log.sparkSession
    dims = {
        "songs": build_songs_distinct(catalog),
        "artists": build_artists_distinct(catalog),
        "users": build_users_plays(log),
        "time": build_time_distinct(log),
    }

    def write_fact():
        fact = build_songplays_lake(log, catalog)
        fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
        sink_partitioned(fact, f"{output}/songplays", ["year", "month"])

    run_in_parallel(
        write_fact,
        *[lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{output}/{name}") for name, df in dims.items()],
    )
    return _count_report(spark, {t: spark.read.parquet(f"{output}/{t}") for t in STAR_TABLES})


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    """The lake job: raw catalog and log to five star tables; rows per written table."""
    return star_from_files(load_catalog(spark, root), load_log(spark, root), work_dir(spark, "lake_star"))


# --- relational ----------------------------------------------------------------------------------

RELATIONAL_SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string",
)
RELATIONAL_USERS = TableSpec(
    "users", "user_id bigint, first_name string, last_name string, gender string, level string"
)
RELATIONAL_TIME = TableSpec(
    "time",
    "time_id bigint, start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
    "weekday int",
)


def relational_tables(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The key-constrained star tables: one row per key, one catalog match per play."""
    songs = build_songs_first(catalog)
    artists = build_artists_last(catalog)
    users = build_users_upsert(log)
    plays = filter_user_plays(log)
    matched = match_first(
        plays,
        songs.select("song_id", "title", "artist_id", "duration"),
        artists.select("artist_id", F.col("name").alias("artist_name")),
    )
    start = epoch_ms_to_timestamp("ts")
    rows = matched.select(
        start.alias("start_time"), F.col("userId").cast("bigint").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "source_file", "ts", "sessionId", "itemInSession",
    )
    numbered = dense_row_numbers(rows, ["source_file", "ts", "sessionId", "itemInSession"], name="songplay_id")
    fact = numbered.select(*RELATIONAL_SONGPLAYS.columns)
    # One time row per play, numbered in the same arrival order as the fact.
    time = numbered.select(
        F.col("songplay_id").alias("time_id"), "start_time", *calendar_parts("start_time", "monday0")
    )
    return {"songs": songs, "artists": artists, "users": users, "time": time, "songplays": fact}


def relational_load(
    spark: SparkSession, namespace: str, catalog: DataFrame, log: DataFrame, strict: bool = True
) -> DataFrame:
    """Load the key-constrained star schema into empty tables of ``namespace``; rows per table.

    Foreign keys from ``songplays`` to ``users``, ``songs`` and ``artists`` are checked after the
    load and, when ``strict``, a dangling reference fails the job.
    """
    specs = {"songs": SONGS, "artists": ARTISTS, "users": RELATIONAL_USERS, "time": RELATIONAL_TIME,
             "songplays": RELATIONAL_SONGPLAYS}
    built = relational_tables(catalog, log)
    for name in STAR_TABLES:
        drop_table(spark, f"{namespace}.{name}")
        create_table(spark, f"{namespace}.{name}", specs[name].ddl)
    run_in_parallel(*[
        lambda name=name: append_rows(spark, f"{namespace}.{name}", built[name].select(*specs[name].columns))
        for name in STAR_TABLES
    ])
    stored = {name: spark.table(f"{namespace}.{name}") for name in STAR_TABLES}
    fk = quality.check_foreign_key(stored["songplays"], {
        "user_id": ("user_id", stored["users"], "user_id"),
        "song_id": ("song_id", stored["songs"], "song_id"),
        "artist_id": ("artist_id", stored["artists"], "artist_id"),
    })
    quality.enforce(fk, strict)
    return _count_report(spark, stored)


def relational_star_load(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """The relational load into a fresh namespace; rows per table."""
    namespace, _ = new_namespace(spark, "relational")
    return relational_load(spark, namespace, load_catalog(spark, root), load_log(spark, root), strict)


# --- warehouse -----------------------------------------------------------------------------------

WAREHOUSE_SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, song_id string, "
    "artist_id string, session_id string, location string, user_agent string",
)
WAREHOUSE_TIME = TableSpec(
    "time",
    "time_id bigint, start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
    "weekday int",
)
WAREHOUSE_TABLES = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")


def stage_log(log: DataFrame) -> DataFrame:
    """Log events as staging rows: field i fills staging column i, typed (ids as text)."""
    return stage_by_position(log, STAGING_EVENTS, LOG_FIELDS)


def stage_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog records as staging rows, matched by field name."""
    return stage_by_name(catalog, STAGING_SONGS)


def _staged_match_side(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id")


def _staged_fact_cols(df: DataFrame, start):
    return [
        start.alias("start_time"), "user_id", "level", "song_id", "artist_id", "session_id",
        "location", "user_agent",
    ]


def warehouse_load(spark: SparkSession, namespace: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stage both inputs into ``namespace``, then build the star schema set-based from staging.

    All tables are dropped and recreated first.  The fact is an inner match of every staged event
    with the staged catalog, numbered from 0; ``time`` is built from the loaded fact.  Returns the
    rows per table.
    """
    specs = {
        "staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS,
        "songplays": WAREHOUSE_SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS,
        "time": WAREHOUSE_TIME,
    }
    t = {name: f"{namespace}.{name}" for name in WAREHOUSE_TABLES}
    for name in WAREHOUSE_TABLES:
        drop_table(spark, t[name])
        create_table(spark, t[name], specs[name].ddl)
    run_in_parallel(
        lambda: append_rows(spark, t["staging_events"], stage_log(log)),
        lambda: append_rows(spark, t["staging_songs"], stage_catalog(catalog)),
    )
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])

    pairs = events.join(
        _staged_match_side(songs),
        (events["song"] == songs["title"]) & (events["artist"] == songs["artist_name"])
        & (events["length"] == songs["duration"]),
    )
    start = epoch_ms_to_second(F.col("ts"))
    fact = pairs.select(*_staged_fact_cols(pairs, start), "item_in_session")
    fact = dense_row_numbers(
        fact, ["start_time", "session_id", "item_in_session", "song_id"], name="songplay_id", start=0
    )
    run_in_parallel(
        lambda: append_rows(spark, t["songplays"], fact.select(*WAREHOUSE_SONGPLAYS.columns)),
        lambda: append_rows(spark, t["users"], events.select(*USERS.columns).distinct()),
        lambda: append_rows(spark, t["songs"], songs.select("song_id", "title", "artist_id", "year", "duration").distinct()),
        lambda: append_rows(spark, t["artists"], songs.select(*[F.col(a).alias(b) for a, b in ARTIST_RENAMES]).distinct()),
    )

    # One time row per fact row, numbered in fact order: the fact's own id is that number.
    loaded = spark.table(t["songplays"])
    time = loaded.select(
        F.col("songplay_id").alias("time_id"), "start_time", *calendar_parts("start_time", "sunday0")
    )
    append_rows(spark, t["time"], time)
    return _count_report(spark, {name: spark.table(t[name]) for name in WAREHOUSE_TABLES})


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse load into a fresh namespace; rows per table after one load."""
    namespace, _ = new_namespace(spark, "warehouse")
    return warehouse_load(spark, namespace, load_log(spark, root), load_catalog(spark, root))


# --- pipeline ------------------------------------------------------------------------------------

PIPELINE_DIMENSIONS = ("users", "songs", "artists", "time")


def create_tables(spark: SparkSession, namespace: str, specs=WAREHOUSE_SPECS) -> DataFrame:
    """Create each spec's table when missing, keeping existing rows; report created and rows."""
    created = {spec.name: create_table(spark, f"{namespace}.{spec.name}", spec.ddl) for spec in specs}
    return _union([
        spark.table(f"{namespace}.{spec.name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), F.lit(created[spec.name]).alias("created"), "row_count"
        )
        for spec in specs
    ])


def reset_tables(spark: SparkSession, namespace: str, specs=WAREHOUSE_SPECS) -> DataFrame:
    """Drop each spec's table if present and recreate it empty; report rows and column count."""
    for spec in specs:
        drop_table(spark, f"{namespace}.{spec.name}")
        create_table(spark, f"{namespace}.{spec.name}", spec.ddl)
    return _union([
        spark.table(f"{namespace}.{spec.name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count",
            F.lit(len(spark.table(f"{namespace}.{spec.name}").columns)).alias("column_count"),
        )
        for spec in specs
    ])


def hashed_fact_from_staging(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged plays left-matched to the staged catalog, keyed by the MD5 of session and second."""
    plays = events.where(F.col("page") == "NextSong")
    side = _staged_match_side(songs).select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.col("duration").alias("_d"),
        "song_id", "artist_id",
    )
    matched = plays.join(
        side, (plays["song"] == side["_t"]) & (plays["artist"] == side["_a"]) & (plays["length"] == side["_d"]),
        "left",
    )
    start = epoch_ms_to_second(F.col("ts"))
    rows = matched.select(*_staged_fact_cols(matched, start))
    return rows.select(hash_key(F.col("session_id"), F.col("start_time")).alias("songplay_id"), *rows.columns)


def load_dimension(
    spark: SparkSession, table: str, spec: TableSpec, batch: DataFrame, mode: str,
    key: str | None = None, folder: str | None = None, match_null: bool = False,
) -> None:
    """Create one dimension if missing and load it under ``mode``.

    Modes: ``append``, ``replace`` and ``merge`` (delete target rows whose ``key`` the batch
    carries, then insert all batch rows; the merged table is written to ``folder``).  ``match_null``
    lets a batch row without a key replace the target's rows without one.
    """
    create_table(spark, table, spec.ddl)
    batch = batch.select(*spec.columns)
    if mode == "append":
        append_rows(spark, table, batch)
    elif mode == "replace":
        replace_rows(spark, table, batch)
    elif mode == "merge":
        if key is None or folder is None:
            raise ValueError("merge needs a key and a folder for the new table version")
        merged = loads.load_delete_insert(spark.table(table), batch, [key], match_null)
        rewrite_table(spark, table, merged, folder)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def refresh_dimension(
    spark: SparkSession,
    table: str,
    spec: TableSpec,
    batch: DataFrame,
    mode: str,
    key: str | None = None,
    folder: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Create one dimension if missing, load it under ``mode``, then check it is not empty.

    Returns ``(row_count, passed)``; with ``strict`` an empty table fails the refresh.
    """
    load_dimension(spark, table, spec, batch, mode, key, folder)
    report = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "passed", F.col("row_count") > 0
    )
    return quality.enforce(report, strict)


def run_in_parallel(*steps, most: int = 8) -> None:
    """Run independent load steps as concurrent Spark jobs, as a task graph runs parallel tasks."""
    with ThreadPoolExecutor(max_workers=min(len(steps), most) or 1) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def staged_run(
    spark: SparkSession, namespace: str, folder: str, log: DataFrame, catalog: DataFrame,
    run_day: str, strict: bool = True, paths: tuple[str, str] | None = None,
) -> DataFrame:
    """One scheduled run for a log day; returns rows and non-empty check per target table.

    Staging is emptied and refilled with the day's log files and the whole catalog; the hashed
    fact is appended; artists are merged by delete-then-insert on ``artist_id``; users, songs and
    time are replaced (time from the whole fact).  Independent steps run concurrently, in the
    order the task graph allows.  ``paths``, the day's lowest and highest file path, lets the scan skip
    other days' row groups.  Every dimension must end non-empty; with ``strict`` an empty one
    fails the run.
    """
    t = {spec.name: f"{namespace}.{spec.name}" for spec in WAREHOUSE_SPECS}
    for spec in WAREHOUSE_SPECS:
        create_table(spark, t[spec.name], spec.ddl)
    if paths:
        log = log.where(F.col("source_file").between(*paths))
    day_rows = log.where(path_date("source_file") == F.to_date(F.lit(run_day)))
    run_in_parallel(
        lambda: replace_rows(spark, t["staging_events"], stage_log(day_rows)),
        lambda: replace_rows(spark, t["staging_songs"], stage_catalog(catalog)),
    )
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    append_rows(spark, t["songplays"], hashed_fact_from_staging(events, songs))
    plays = events.where(F.col("page") == "NextSong")
    artists_batch = songs.select(*[F.col(a).alias(b) for a, b in ARTIST_RENAMES]).distinct()
    run_in_parallel(
        lambda: load_dimension(spark, t["users"], USERS, plays.select(*USERS.columns).distinct(), "replace"),
        lambda: load_dimension(
            spark, t["songs"], SONGS,
            songs.select("song_id", "title", "artist_id", "year", "duration").distinct(), "replace"),
        lambda: load_dimension(spark, t["artists"], ARTISTS, artists_batch, "merge", key="artist_id",
                               folder=f"{folder}/artists-{run_day}-{uuid.uuid4().hex[:8]}", match_null=True),
        lambda: load_dimension(spark, t["time"], TIME, time_parts(spark.table(t["songplays"]), weekday="sunday0"),
                               "replace"),
    )
    names = ("songplays", "users", "songs", "artists", "time")
    counts = _count_report(spark, {name: spark.table(t[name]) for name in names}).collect()
    rows = [(r["table_name"], r["row_count"], r["row_count"] > 0) for r in counts]
    empty = [name for name, _, passed in rows if name in PIPELINE_DIMENSIONS and not passed]
    if strict and empty:
        raise quality.DataQualityError(f"run {run_day}: empty dimension(s) {', '.join(empty)}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")


def hourly_staged_load(spark: SparkSession, root: str, run_day: str = "2019-01-05") -> DataFrame:
    """One scheduled run on empty targets; rows and check result per target table."""
    namespace, folder = new_namespace(spark, "pipeline")
    return staged_run(spark, namespace, folder, load_log(spark, root), load_catalog(spark, root), run_day)


def log_days(log: DataFrame) -> dict[str, tuple[str, str]]:
    """The days named by the log's file paths, ascending, each with its lowest and highest path."""
    days = log.groupBy(path_date("source_file").alias("d")).agg(F.min("source_file"), F.max("source_file"))
    return {d.isoformat(): (low, high) for d, low, high in days.where("d is not null").orderBy("d").collect()}


def hourly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled load once per log day, in order, one at a time; final rows per table.

    A run whose check fails raises and stops the later runs.
    """
    namespace, folder = new_namespace(spark, "backfill")
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    for day, paths in log_days(log).items():
        staged_run(spark, namespace, folder, log, catalog, day, paths=paths).collect()
    return _count_report(spark, {
        name: spark.table(f"{namespace}.{name}") for name in ("songplays", "users", "songs", "artists", "time")
    })


BACKFILL_RUNS = TableSpec(
    "backfill_runs", "run_day date, status string, empty_tables string, songplays_rows bigint"
)


def recorded_backfill(spark: SparkSession, namespace: str, folder: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run the scheduled load once per log day, in order, until one fails; a stored record of all days.

    Each run's outcome is added to the table ``backfill_runs`` of ``namespace`` as soon as it is known:
    ``passed`` or ``failed`` with the dimensions that ended empty, and the rows of the fact by then.  What a
    failed run loaded stays.  Later days are recorded as ``not run``.
    """
    runs = f"{namespace}.{BACKFILL_RUNS.name}"
    create_table(spark, runs, BACKFILL_RUNS.ddl)

    def record(rows: list[tuple]) -> None:
        append_rows(spark, runs, spark.createDataFrame(rows, BACKFILL_RUNS.ddl).coalesce(1))

    days = log_days(log)
    left = list(days)
    for day, paths in days.items():
        tables = staged_run(spark, namespace, folder, log, catalog, day, strict=False, paths=paths).collect()
        empty = sorted(r["table_name"] for r in tables if r["table_name"] in PIPELINE_DIMENSIONS and not r["passed"])
        fact_rows = next(r["row_count"] for r in tables if r["table_name"] == "songplays")
        record([(date.fromisoformat(day), "failed" if empty else "passed", ",".join(empty) or None, fact_rows)])
        left.remove(day)
        if empty:
            break
    if left:
        record([(date.fromisoformat(day), "not run", None, None) for day in left])
    return spark.table(runs)


def dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The artists dimension refreshed three times from the catalog: append, merge, replace."""
    namespace, folder = new_namespace(spark, "refresh")
    batch = build_artists_distinct(load_catalog(spark, root))
    table = f"{namespace}.artists"
    rows = []
    for run, mode in enumerate(("append", "merge", "replace"), start=1):
        r = refresh_dimension(spark, table, ARTISTS, batch, mode, key="artist_id",
                              folder=f"{folder}/artists-run{run}").first()
        rows.append((run, mode, r["row_count"], r["passed"]))
    return spark.createDataFrame(rows, "run int, mode string, row_count bigint, passed boolean")


def fact_rerun_append(spark: SparkSession, root: str) -> DataFrame:
    """The hashed fact appended twice from fully restaged logs; copies of each distinct row."""
    namespace, _ = new_namespace(spark, "rerun")
    table = f"{namespace}.songplays"
    create_table(spark, table, SONGPLAYS_HASHED.ddl)
    fact = build_songplays_hashed(load_log(spark, root), load_catalog(spark, root))
    append_rows(spark, table, fact)
    append_rows(spark, table, fact)
    return spark.table(table).groupBy(*SONGPLAYS_HASHED.columns).agg(F.count(F.lit(1)).alias("copies"))


# --- SQL statements of the same results, for checking --------------------------------------------

_PLAYS = "SELECT * FROM listen_events WHERE page = 'NextSong'"
_LEFT_FACT = """FROM listen_events p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration WHERE p.page = 'NextSong'"""
_INNER_PAIRS = """FROM listen_events p JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration"""
_SONG_ROWS = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
_ARTIST_ROWS = """SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_catalog"""
_USER_ROWS = "SELECT DISTINCT userId, firstName, lastName, gender, level FROM"

LAKE_STAR_BUILD_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS row_count FROM ({_SONG_ROWS})
UNION ALL SELECT 'artists', count(*) FROM ({_ARTIST_ROWS})
UNION ALL SELECT 'users', count(*) FROM ({_USER_ROWS} ({_PLAYS}))
UNION ALL SELECT 'time', count(DISTINCT ts) FROM ({_PLAYS}) WHERE ts IS NOT NULL
UNION ALL SELECT 'songplays', count(*) {_LEFT_FACT}
"""

_DIGIT_PLAYS = f"SELECT * FROM ({_PLAYS}) WHERE regexp_full_match(userId, '[0-9]+')"

RELATIONAL_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, count(DISTINCT song_id) AS row_count FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
UNION ALL SELECT 'users', count(DISTINCT CAST(userId AS BIGINT)) FROM ({_DIGIT_PLAYS})
UNION ALL SELECT 'time', count(*) FROM ({_DIGIT_PLAYS})
UNION ALL SELECT 'songplays', count(*) FROM ({_DIGIT_PLAYS})
"""

WAREHOUSE_STAR_LOAD_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) {_INNER_PAIRS}
UNION ALL SELECT 'users', count(*) FROM ({_USER_ROWS} listen_events)
UNION ALL SELECT 'songs', count(*) FROM ({_SONG_ROWS})
UNION ALL SELECT 'artists', count(*) FROM ({_ARTIST_ROWS})
UNION ALL SELECT 'time', count(*) {_INNER_PAIRS}
"""

_DAY_FILES = "regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1)"

HOURLY_STAGED_LOAD_SQL = f"""
WITH staged AS (SELECT * FROM listen_events WHERE {_DAY_FILES} = '2019-01-05' AND page = 'NextSong'),
counts AS (
  SELECT 'songplays' AS table_name, count(*) AS row_count FROM staged p LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  UNION ALL SELECT 'users', count(*) FROM ({_USER_ROWS} staged)
  UNION ALL SELECT 'songs', count(*) FROM ({_SONG_ROWS})
  UNION ALL SELECT 'artists', count(*) FROM ({_ARTIST_ROWS})
  UNION ALL SELECT 'time', count(*) FROM staged p LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration)
SELECT table_name, row_count, row_count > 0 AS passed FROM counts
"""

HOURLY_BACKFILL_SQL = f"""
WITH last_day AS (SELECT max({_DAY_FILES}) AS d FROM listen_events),
staged AS (SELECT * FROM listen_events, last_day WHERE {_DAY_FILES} = last_day.d AND page = 'NextSong')
SELECT 'songplays' AS table_name, count(*) AS row_count {_LEFT_FACT}
UNION ALL SELECT 'users', count(*) FROM ({_USER_ROWS} staged)
UNION ALL SELECT 'songs', count(*) FROM ({_SONG_ROWS})
UNION ALL SELECT 'artists', count(*) FROM ({_ARTIST_ROWS})
UNION ALL SELECT 'time', count(*) {_LEFT_FACT}
"""

DIMENSION_REFRESH_SQL = f"""
WITH b AS ({_ARTIST_ROWS})
SELECT 1 AS run, 'append' AS mode, count(*) AS row_count, count(*) > 0 AS passed FROM b
UNION ALL SELECT 2, 'merge', count(*) + count(*) FILTER (WHERE artist_id IS NULL),
  count(*) + count(*) FILTER (WHERE artist_id IS NULL) > 0 FROM b
UNION ALL SELECT 3, 'replace', count(*), count(*) > 0 FROM b
"""

FACT_RERUN_APPEND_SQL = """
SELECT md5(CAST(p.sessionId AS VARCHAR)
    || strftime(make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000) AS start_time, p.userId AS user_id, p.level,
  c.song_id, c.artist_id, CAST(p.sessionId AS VARCHAR) AS session_id, p.location,
  p.userAgent AS user_agent, 2 * count(*) AS copies
FROM listen_events p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong' GROUP BY ALL
"""
