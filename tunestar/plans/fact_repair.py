"""A fact table by log day whose unmatched plays are filled in once their songs reach the catalog.

Each stored row keeps the title, artist and length that were played, so that a later catalog can be matched
without the log.  ``hit`` counts the catalog rows of one play from 0 and is NULL while there is none;
``matched`` says whether a play found its song when it was loaded or later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_second, hash_key, path_date, utc_date
from tunestar.operators.filters import filter_plays
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.jobs import log_days, run_in_parallel
from tunestar.session import work_dir

FILE_DAY = "file_day"
AT_LOAD, REPAIRED = "load", "repair"
PLAYED = ("song", "artist", "length")
PLAY_DDL = (
    "songplay_id string, start_time timestamp_ntz, user_id string, level string, session_id bigint, "
    "location string, user_agent string, song string, artist string, length double"
)
FACT_DDL = f"{PLAY_DDL}, hit int, song_id string, artist_id string, matched string, {FILE_DAY} date"


def catalog_hits(catalog: DataFrame) -> DataFrame:
    """Per title, artist and length the catalog rows that carry it, each with the day it arrived."""
    row = F.struct("song_id", "artist_id", utc_date("file_modified").alias("arrived"))
    played = [F.col(c).alias(p) for c, p in zip(("title", "artist_name", "duration"), PLAYED)]
    return catalog.select(*played, row.alias("row")).dropna(subset=list(PLAYED)).groupBy(*PLAYED).agg(
        F.collect_list("row").alias("hits")
    )


def _match(plays: DataFrame, hits: DataFrame, usable: Column, how: str) -> DataFrame:
    """One row per play and usable hit; a play without any keeps one row with NULL ids."""
    found = plays.join(hits, list(PLAYED), "left").withColumn("hits", usable)
    rows = found.select("*", F.posexplode_outer("hits").alias("hit", "row"))
    return rows.withColumns({
        "song_id": F.col("row.song_id"), "artist_id": F.col("row.artist_id"),
        "matched": F.when(F.col("hit").isNotNull(), how),
    }).drop("hits", "row")


def load_fact_day(log: DataFrame, hits: DataFrame, day: str, fact: str) -> None:
    """Store the plays of one log day, matched to what the catalog held on that day; replaces that day."""
    plays = filter_plays(log).where(path_date("source_file") == F.lit(day).cast("date"))
    start = epoch_ms_to_second("ts")
    rows = plays.select(
        hash_key(F.col("sessionId"), start).alias("songplay_id"), start.alias("start_time"),
        F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), *PLAYED,
    )
    known = F.filter("hits", lambda h: h["arrived"] <= F.lit(day).cast("date"))
    _match(rows, hits, known, AT_LOAD).write.mode("overwrite").parquet(f"{fact}/{FILE_DAY}={day}")


def read_fact(spark: SparkSession, fact: str) -> DataFrame:
    """The stored fact, with the log day of each row."""
    return spark.read.schema(FACT_DDL).option("basePath", fact).parquet(fact)


def repair_fact(spark: SparkSession, fact: str, hits: DataFrame, folder: str) -> list[str]:
    """Match plays without a song once more and rewrite the days on which that finds any; returns those days.

    An unmatched row gives way to one row per catalog row.  Rows that had a match stay as they are, and days
    without a new match aren't touched, so repairing again changes nothing.  ``folder`` holds the new days
    until all are complete.
    """
    stored = read_fact(spark, fact)
    open_plays = stored.where("hit is null")
    days = [row[0] for row in open_plays.join(hits, list(PLAYED), "left_semi").select(FILE_DAY).distinct().collect()]
    if not days:
        return []
    changed = stored.where(F.col(FILE_DAY).isin(days))
    again = changed.where("hit is null").drop("hit", "song_id", "artist_id", "matched")
    rows = changed.where("hit is not null").unionByName(_match(again, hits, F.col("hits"), REPAIRED))
    rows.write.partitionBy(FILE_DAY).parquet(folder)
    read_fact(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        FILE_DAY
    ).parquet(fact)
    return sorted(str(day) for day in days)


def match_report(fact: DataFrame) -> DataFrame:
    """Per log day: plays, and how many found their song when loaded, later, or not at all."""
    first = fact.where("coalesce(hit, 0) = 0")
    return first.groupBy(FILE_DAY).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("matched").eqNullSafe(AT_LOAD)).alias("matched_at_load"),
        F.count_if(F.col("matched").eqNullSafe(REPAIRED)).alias("repaired"),
        F.count_if(F.col("matched").isNull()).alias("unmatched"),
    )


def late_catalog_repair(spark: SparkSession, root: str) -> DataFrame:
    """Plays loaded day by day against the catalog of the day, then repaired with the whole catalog."""
    base = work_dir(spark, "fact_repair")
    log = load_log(spark, root)
    catalog_hits(load_catalog(spark, root)).write.parquet(f"{base}/hits")
    hits = spark.read.parquet(f"{base}/hits")
    fact = f"{base}/songplays"
    run_in_parallel(*[
        lambda day=day, paths=paths: load_fact_day(log.where(F.col("source_file").between(*paths)), hits, day, fact)
        for day, paths in log_days(log).items()
    ])
    repair_fact(spark, fact, hits, f"{base}/repaired")
    return match_report(read_fact(spark, fact))


# --- SQL statement of the same result ------------------------------------------------------------

LATE_CATALOG_REPAIR_SQL = """
WITH plays AS (
  SELECT *, CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE) AS file_day
  FROM listen_events WHERE page = 'NextSong'),
arrivals AS (
  SELECT title, artist_name, duration, CAST(min(file_modified) AS DATE) AS arrived FROM song_catalog GROUP BY ALL)
SELECT file_day, count(*) AS plays, count(*) FILTER (arrived <= file_day) AS matched_at_load,
  count(*) FILTER (arrived > file_day) AS repaired, count(*) FILTER (arrived IS NULL) AS unmatched
FROM plays LEFT JOIN arrivals ON song = title AND artist = artist_name AND length = duration GROUP BY file_day
"""
