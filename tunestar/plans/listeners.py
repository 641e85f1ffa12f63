"""What listeners did: songs they skipped, and their habits before they cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_date
from tunestar.operators.filters import PLAY_PAGE, filter_timed_plays
from tunestar.operators.nearest import nearest_earlier
from tunestar.plans.inputs import load_log
from tunestar.schemas import LOG_FIELDS

MINUTE = 60_000
CANCELLED = "Cancellation Confirmation"
# Copies of each user's cancellation, so that a very busy user's events meet it in several tasks.
CANCELLATION_COPIES = 16


def skip_rates(log: DataFrame) -> DataFrame:
    """Per song and artist: plays, those followed by another play in the session, and those cut short.

    Copies of one event count once.  Any later play of the session ends a song, also one without a title;
    plays at the same moment end together.
    """
    events = filter_timed_plays(log).where("sessionId is not null").select(*LOG_FIELDS).distinct()
    counted = F.expr("song is not null and artist is not null and length > 0 and not isnan(length)")
    moments = events.groupBy(
        "sessionId", (-F.col("ts")).alias("back"), *[F.when(counted, F.col(c)).alias(c) for c in ("song", "artist", "length")]
    ).agg(F.count(F.lit(1)).alias("n"))
    # Counted backwards, the next play is the nearest earlier one.
    ended = nearest_earlier(moments, ["sessionId"], "back", F.col("back"), "next", MINUTE).where("song is not null")
    heard = (F.col("back") - F.col("next")) / 1000
    totals = ended.groupBy("song", "artist").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("next").isNotNull(), F.col("n")).otherwise(0)).alias("followed"),
        F.sum(F.when(heard < F.col("length"), F.col("n")).otherwise(0)).alias("skipped"),
    )
    return totals.withColumn("skip_rate", F.expr("try_divide(skipped, followed)"))


def song_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often listeners start another song before this one has ended."""
    return skip_rates(load_log(spark, root))


def listener_features(log: DataFrame) -> DataFrame:
    """One row per user for modelling cancellations, from events before the user's first cancellation.

    Copies of one event count once; events without a time or a user don't count, nor does the page on which
    a cancellation begins.  Users who did nothing before cancelling have zeros.
    """
    events = log.where("ts is not null and userId <> ''").select(*LOG_FIELDS).distinct()
    copy = F.pmod(F.xxhash64("ts", "sessionId", "itemInSession"), F.lit(CANCELLATION_COPIES))
    ends = log.where((F.col("page") == CANCELLED) & F.expr("ts is not null and userId <> ''")).groupBy("userId").agg(
        F.min("ts").alias("end")
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(CANCELLATION_COPIES - 1)).cast("array<bigint>")))
    joined = events.withColumn("copy", copy).join(ends, ["userId", "copy"], "left")
    counts = (F.col("end").isNull() | (F.col("ts") < F.col("end"))) & ~F.col("page").eqNullSafe("Cancel")
    play = counts & (F.col("page") == PLAY_PAGE)
    pages = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "adverts": "Roll Advert"}
    return joined.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.col("end").isNotNull()).alias("cancelled"),
        F.count_distinct(F.when(counts, epoch_ms_to_date("ts"))).alias("active_days"),
        F.count_distinct(F.when(counts, F.col("sessionId"))).alias("sessions"),
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.col("artist"))).alias("artists"),
        *[F.count_if(counts & (F.col("page") == page)).alias(name) for name, page in pages.items()],
        F.max(F.when(counts & F.col("level").isNotNull(), F.struct("ts", "level")))["level"].alias("level"),
    )


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Each user's activity before cancelling, and whether they cancelled."""
    return listener_features(load_log(spark, root))


# --- SQL statements of the same results ----------------------------------------------------------

SONG_SKIP_RATES_SQL = """
WITH events AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL),
moments AS (
  SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next_ts
  FROM (SELECT DISTINCT sessionId, ts FROM events))
SELECT song, artist, count(*) AS plays, count(next_ts) AS followed,
  count(*) FILTER ((next_ts - ts) / 1000 < length) AS skipped, skipped / nullif(followed, 0) AS skip_rate
FROM events JOIN moments USING (sessionId, ts)
WHERE song IS NOT NULL AND artist IS NOT NULL AND length > 0 AND NOT isnan(length) GROUP BY song, artist
"""

CHURN_FEATURES_SQL = """
WITH events AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
ends AS (SELECT userId, min(ts) AS stop FROM events WHERE page = 'Cancellation Confirmation' GROUP BY userId),
marked AS (
  SELECT *, (stop IS NULL OR ts < stop) AND page IS DISTINCT FROM 'Cancel' AS counts
  FROM events LEFT JOIN ends USING (userId))
SELECT userId AS user_id, bool_or(stop IS NOT NULL) AS cancelled,
  count(DISTINCT ts // 86400000) FILTER (counts) AS active_days, count(DISTINCT sessionId) FILTER (counts) AS sessions,
  count(*) FILTER (counts AND page = 'NextSong') AS plays,
  count(DISTINCT artist) FILTER (counts AND page = 'NextSong') AS artists,
  count(*) FILTER (counts AND page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (counts AND page = 'Thumbs Down') AS thumbs_down,
  count(*) FILTER (counts AND page = 'Roll Advert') AS adverts,
  arg_max(level, (ts, level)) FILTER (counts AND level IS NOT NULL) AS level
FROM marked GROUP BY userId
"""
