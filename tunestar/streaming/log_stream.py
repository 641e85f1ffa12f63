"""Structured Streaming jobs over a folder where activity log files keep arriving.

Each job reads new JSON files with the declared log schema, remembers processed files in its
checkpoint, and can be stopped and restarted (or rerun with no new file) without losing or
repeating input: the file source and the checkpoint give exactly-once processing.

* :func:`incremental_fact_load` adds hashed fact rows (static join with the catalog) to a Parquet table
  with one folder per log file.  The table itself thus says which files it holds, so batch loads and
  streams can share it, and a stream with a new checkpoint adds just what is missing.
* :func:`users_stream_upsert` and :func:`daily_play_counts_stream` keep per-key aggregates in the
  state store and merge each micro-batch's changed keys into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions import epoch_ms_to_date, epoch_ms_to_second, hash_key
from tunestar.operators.filters import filter_plays, filter_user_plays
from tunestar.operators.matching import match_left
from tunestar.schemas import LOG_SCHEMA
from tunestar.sources.csv import relative_path

VERSION = "version"
#: Parts of a keyed stream's state, at most.  Every part reports on each batch, so hundreds cost more than they help.
STATE_PARTITIONS = 32
_PARTITIONS = "spark.sql.shuffle.partitions"
SOURCE, LOADED_BY = "source_file", "loaded_by"
SONGPLAYS_STREAM_DDL = (
    "songplay_id string, start_time timestamp_ntz, user_id string, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string"
)


def read_log_stream(spark: SparkSession, log_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New log files below ``log_dir`` as a stream of events with their relative ``source_file``."""
    reader = (
        spark.readStream.schema(LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    events = reader.json(log_dir)
    return events.withColumn("source_file", relative_path(F.input_file_name(), log_dir))


def hashed_fact_rows(events: DataFrame, catalog: DataFrame, *kept: str) -> DataFrame:
    """Plays left-matched to the catalog, whole-second start and MD5 key of session and second."""
    matched = match_left(filter_plays(events), catalog)
    start = epoch_ms_to_second("ts")
    return matched.select(
        hash_key(F.col("sessionId"), start).alias("songplay_id"),
        start.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *kept,
    )


def _run(query_builder, available_now: bool):
    if available_now:
        query_builder = query_builder.trigger(availableNow=True)
    return _finished(query_builder.start(), available_now)


def _run_keyed(spark: SparkSession, query_builder, available_now: bool):
    """Run a stream that keeps state per key; its checkpoint remembers the number of state partitions."""
    if available_now:
        query_builder = query_builder.trigger(availableNow=True)
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(min(int(before), STATE_PARTITIONS)))
    try:
        query = query_builder.start()  # copies the session's settings
    finally:
        spark.conf.set(_PARTITIONS, before)
    return _finished(query, available_now)


def _finished(query, available_now: bool):
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def _exists(read) -> bool:
    """Whether the path that ``read`` opens exists."""
    try:
        read()
    except Exception as err:
        if _missing(err):
            return False
        raise
    return True


def read_fact_table(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows stored in ``target``, each with its log file and what loaded it (empty before the first)."""
    try:
        return spark.read.schema(f"{SONGPLAYS_STREAM_DDL}, {LOADED_BY} string, {SOURCE} string").parquet(target)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], f"{SONGPLAYS_STREAM_DDL}, {LOADED_BY} string, {SOURCE} string")
        raise


def require_known_files(spark: SparkSession, target: str) -> None:
    """Refuse a table that doesn't say which log files its rows came from."""
    if _exists(lambda: spark.read.parquet(target)) and SOURCE not in spark.read.parquet(target).columns:
        raise ValueError(f"{target} does not record which log files it holds; load it anew with load_fact_files")


def load_fact_files(events: DataFrame, catalog: DataFrame, target: str, loaded_by: str = "batch") -> None:
    """Add the plays of those log files that the fact table doesn't hold yet.

    ``events`` carries whole files, named by ``source_file``.  Every file gets a folder of its own, which
    appears complete or not at all, so a load that failed half way can simply run again.
    """
    spark = events.sparkSession
    plays = filter_plays(events)
    stored = read_fact_table(spark, target)
    # A few names per batch; they let Spark look at these files' folders only.
    files = [row[0] for row in plays.select(SOURCE).distinct().collect()]
    held = {row[0] for row in stored.where(F.col(SOURCE).isin(files)).select(SOURCE).distinct().collect()}
    new = [file for file in files if file not in held]
    if new:
        rows = hashed_fact_rows(plays.where(F.col(SOURCE).isin(new)), catalog, SOURCE)
        rows.withColumn(LOADED_BY, F.lit(loaded_by)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(SOURCE).parquet(target)


def incremental_fact_load(
    spark: SparkSession, log_dir: str, catalog: DataFrame, target: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Add the fact rows of newly arrived log files to the Parquet table ``target``.

    With ``available_now`` the call processes every file present and returns; otherwise the
    query keeps running and is returned.  The table may hold rows of :func:`load_fact_files` or of a stream
    whose checkpoint was lost: files that it holds are not added again.
    """
    require_known_files(spark, target)
    writer = read_log_stream(spark, log_dir, files_per_batch).writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(lambda events, _: load_fact_files(events, catalog, target, "stream"))
    return _run(writer, available_now)


# --- keyed aggregates merged into a versioned table ----------------------------------------------

def read_versioned(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The latest complete version of a versioned table (empty before the first version)."""
    try:
        stored = spark.read.schema(T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])).parquet(target)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
    latest = stored.agg(F.max(VERSION).alias("_latest"))
    return stored.join(F.broadcast(latest), stored[VERSION] == latest["_latest"]).select(*schema.fieldNames())


def _latest_before(spark: SparkSession, target: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of the newest version written by an earlier micro-batch (empty if there is none)."""
    with_version = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
    try:
        stored = spark.read.schema(with_version).parquet(target)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
    earlier = stored.where(F.col(VERSION) < F.lit(batch_id))
    latest = earlier.agg(F.max(VERSION).alias("_latest"))
    return earlier.join(F.broadcast(latest), earlier[VERSION] == latest["_latest"]).select(*schema.fieldNames())


def require_own_table(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Refuse to start a new checkpoint on a table that another one filled.

    The counts and winners behind the table live in the checkpoint; without it they can't be continued.
    """
    begun = _exists(lambda: spark.read.text(f"{checkpoint.rstrip('/')}/metadata"))
    if not begun and _exists(lambda: spark.read.parquet(target)):
        raise ValueError(f"{target} belongs to another checkpoint than {checkpoint}; start with a new table")


def _merge_into_versions(target: str, key: list[str], schema: T.StructType):
    """A foreachBatch function: replace changed keys and write the result as version ``batch_id``.

    Replaying a batch after a failure rewrites the same version from the same previous version,
    so the table never counts a batch twice.
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select(*schema.fieldNames())
        previous = _latest_before(spark, target, schema, batch_id)
        kept = previous.join(changed.select(*key), key, "left_anti")
        merged = kept.unionByName(changed).withColumn(VERSION, F.lit(batch_id).cast("long"))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            VERSION
        ).parquet(target)

    return merge


USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
DAILY_PLAYS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("plays", T.LongType()),
])


def users_stream_upsert(
    spark: SparkSession, log_dir: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Keep the users dimension current: first name as first seen, the rest as last seen.

    Arrival order is (source_file, ts) and then the whole event, so the result does not depend
    on how files are grouped into micro-batches.  Per-user state holds the current winners.
    """
    require_own_table(spark, target, checkpoint)
    plays = filter_user_plays(read_log_stream(spark, log_dir, files_per_batch))
    order = F.struct("source_file", "ts", *[F.col(c) for c in LOG_SCHEMA.fieldNames()])
    users = plays.groupBy(F.col("userId").try_cast("bigint").alias("user_id")).agg(
        F.min_by(F.col("firstName"), order).alias("first_name"),
        F.max_by(F.struct("lastName", "gender", "level"), order).alias("_last"),
    ).where(F.col("user_id").isNotNull())
    rows = users.select(
        "user_id", "first_name", F.col("_last.lastName").alias("last_name"),
        F.col("_last.gender").alias("gender"), F.col("_last.level").alias("level"),
    )
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _merge_into_versions(target, ["user_id"], USERS_SCHEMA)
    )
    return _run_keyed(spark, writer, available_now)


def daily_play_counts_stream(
    spark: SparkSession, log_dir: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Keep play counts per UTC event day; late rows count toward their event day, whatever delay.

    No watermark is set: the state is one counter per day, so every late row still finds its day.
    """
    require_own_table(spark, target, checkpoint)
    plays = filter_plays(read_log_stream(spark, log_dir, files_per_batch)).where(F.col("ts").isNotNull())
    counts = plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _merge_into_versions(target, ["day"], DAILY_PLAYS_SCHEMA)
    )
    return _run_keyed(spark, writer, available_now)
