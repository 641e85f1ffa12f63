"""Activity reports over the log and the price series.

Every report is an aggregation Spark combines map-side before shuffling (counts, distinct counts,
min/max), so the heaviest user adds one partial row per task rather than one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    hash_key,
    path_date,
    previous_day,
)
from tunestar.operators.filters import (
    filter_known_listeners,
    filter_plays,
    filter_timed_plays,
)
from tunestar.operators.marks import MARK_BITS, flag_marked
from tunestar.operators.numbering import dense_row_numbers
from tunestar.plans.inputs import load_log, load_prices
from tunestar.schemas import LOG_FIELDS

# --- plays over time ---------------------------------------------------------------------------


def play_events(spark: SparkSession, root: str) -> DataFrame:
    """Only song plays of the activity log, every column, repeats kept."""
    return filter_plays(load_log(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day and subscription level."""
    plays = filter_timed_plays(load_log(spark, root))
    return plays.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def level_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, plays by paying users and their share."""
    plays = filter_timed_plays(load_log(spark, root))
    daily = plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )
    return daily.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct identified listeners and their plays."""
    plays = filter_known_listeners(load_log(spark, root))
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def approx_daily_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog++ estimate of distinct identified listeners.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps estimates well inside 5%.
    The sketch merges map-side, so cost does not grow with the number of distinct users per day.
    """
    plays = filter_known_listeners(load_log(spark, root))
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners_estimate")
    )


def plays_cube(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listened seconds by UTC month, level and gender with every subtotal (a cube).

    ``grouping_id`` tells subtotal rows from groups whose own value is NULL: bit 2 is set when
    the month is rolled up, bit 1 for the level, bit 0 for the gender.  Plays are grouped first, so
    the cube copies one row per group and not each play.
    """
    plays = filter_timed_plays(load_log(spark, root))
    month = F.date_trunc("month", epoch_ms_to_timestamp("ts")).cast("date").alias("month")
    # Decimals, so that subtotals add up exactly whatever the order.
    groups = plays.groupBy(month, "level", "gender").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(F.col("length").cast("decimal(26,10)")).alias("seconds")
    )
    return groups.cube("month", "level", "gender").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("plays").alias("plays"),
        F.sum("seconds").cast("decimal(38,10)").alias("listened_seconds"),
    )


def event_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct play time as a timestamp, its whole second and its calendar parts."""
    ts = filter_plays(load_log(spark, root)).where(F.col("ts").isNotNull()).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    parts = calendar_parts(start)[:-1]
    return ts.select(
        "ts",
        start.alias("start_time"),
        epoch_ms_to_second("ts").alias("start_second"),
        *parts,
        F.dayofweek(start).alias("weekday_sun1"),
        (F.dayofweek(start) - 1).alias("weekday_sun0"),
        F.weekday(start).alias("weekday_mon0"),
    )


def songplay_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Each play with its whole-second start time and the MD5 key of session and second."""
    plays = filter_plays(load_log(spark, root))
    start = epoch_ms_to_second("ts")
    return plays.select(
        "sessionId", "ts", start.alias("start_time"), hash_key(F.col("sessionId"), start).alias("songplay_id")
    )


def dense_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Plays numbered 1..N in (ts, sessionId, itemInSession, source_file) order, NULLs first."""
    plays = filter_plays(load_log(spark, root)).select("ts", "sessionId", "itemInSession", "source_file")
    numbered = dense_row_numbers(plays, ["ts", "sessionId", "itemInSession", "source_file"])
    return numbered.select("row_id", "ts", "sessionId", "itemInSession", "source_file")


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A quick look: ``n`` rows of the activity log, whichever Spark reads first."""
    return load_log(spark, root).limit(n)


# --- users and sessions ------------------------------------------------------------------------

_LEVEL_ORDER = ("ts", "source_file", "sessionId", "itemInSession", "level")


def level_history(events: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Validity intervals of each user's subscription level.

    A run is a maximal stretch of consecutive events (per user, in ``_LEVEL_ORDER``) with one level.
    To stay balanced when one user produces a large share of all events, events are summarized per
    (user, time bucket) first: each bucket's first and last level and whether it mixes levels.  A
    per-user window then runs over bucket summaries only, and just the rare buckets that mix
    levels are examined event by event, each bucket on its own.
    """
    order = F.struct(*[F.col(c) for c in _LEVEL_ORDER])
    ev = events.select(
        F.col("userId").alias("user_id"), "level", "ts",
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_bucket"), order.alias("_ord"),
    )
    summary = ev.groupBy("user_id", "_bucket").agg(
        F.min_by("level", "_ord").alias("_first_level"),
        F.max_by("level", "_ord").alias("_last_level"),
        F.min("_ord").alias("_first_ord"),
        (F.min("level") != F.max("level")).alias("_mixed"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    summary = summary.withColumn("_prev_level", F.lag("_last_level").over(by_user))
    bucket_starts = summary.where(
        F.col("_prev_level").isNull() | (F.col("_prev_level") != F.col("_first_level"))
    ).select("user_id", F.col("_first_level").alias("level"), F.col("_first_ord.ts").alias("valid_from"),
             F.col("_first_ord").alias("_ord"))
    mixed = summary.where("_mixed").select("user_id", "_bucket")
    inner = ev.join(mixed, ["user_id", "_bucket"], "left_semi")
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_ord")
    inner_starts = (
        inner.withColumn("_prev", F.lag("level").over(in_bucket))
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level")))
        .select("user_id", "level", F.col("ts").alias("valid_from"), "_ord")
    )
    starts = bucket_starts.unionByName(inner_starts)
    next_start = Window.partitionBy("user_id").orderBy("_ord")
    return starts.withColumn("valid_to", F.lead("valid_from").over(next_start)).select(
        "user_id", "level", "valid_from", "valid_to"
    )


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each identified user's subscription level over time as validity intervals."""
    log = load_log(spark, root)
    events = log.where(
        F.col("userId").isNotNull() & (F.col("userId") != "")
        & F.col("ts").isNotNull() & F.col("level").isNotNull()
    )
    return level_history(events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: its user, event and play counts, first and last time and span.

    Copies of one event delivered in several files count once.
    """
    log = flag_repeats(load_log(spark, root).where(F.col("sessionId").isNotNull()).select(*LOG_FIELDS))
    facts = ["sessionId", "userId", "page", "ts"]
    events = log.where(~F.col(REPEATS)).select(*facts).unionAll(
        log.where(REPEATS).select(*LOG_FIELDS).distinct().select(*facts)
    )
    summary = events.groupBy("sessionId").agg(
        F.max(F.when(F.col("userId") != "", F.col("userId"))).alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return summary.withColumn("span_ms", F.col("last_ts") - F.col("first_ts"))


# --- delivery quality of the log ---------------------------------------------------------------


REPEATS = "_repeats"


def flag_repeats(log: DataFrame, mark_bits: int = MARK_BITS) -> DataFrame:
    """Add ``_repeats``: false only for rows whose eighteen event fields occur once (NULLs equal).

    A 64-bit hash of the event fields is counted first: that shuffle carries one number per row
    and combines map-side.  Every repeated hash sets one bit of a table that all tasks get, whose size is
    bounded whatever the log's, so the wide rows themselves are never shuffled.  A few rows that occur
    once share a bit with others; callers compare the flagged rows exactly.
    """
    hashed = log.withColumn("_fp", F.xxhash64(*[F.col(c) for c in LOG_FIELDS], F.lit("|")))
    repeated = hashed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fp")
    return flag_marked(hashed, "_fp", repeated, REPEATS, mark_bits).drop("_fp")


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, within one file or again in a later file.

    Candidates come from :func:`flag_repeats`; then two plain aggregations give copies per
    (event, file) and, per event, the copies and files.
    """
    candidates = flag_repeats(load_log(spark, root)).where(REPEATS)
    per_file = candidates.groupBy(*LOG_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("_copies"))
    groups = per_file.groupBy(*LOG_FIELDS).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return groups.where(F.col("copies") > 1).select(
        "sessionId", "itemInSession", "ts", "userId", "page", "copies", "files"
    )


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows, rows that happened on an earlier day, and the largest delay in days."""
    log = load_log(spark, root)
    delay = F.datediff(path_date("source_file"), epoch_ms_to_date("ts"))
    per_file = log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).alias("_max_delay"),
    )
    return per_file.select(
        "source_file", "rows", "late_rows",
        F.coalesce(F.col("_max_delay"), F.lit(0)).cast("int").alias("max_days_late"),
    )


def log_day_slice(
    spark: SparkSession, root: str, run_date: str = "2019-01-05",
    template: str = "log_data/{yyyy}/{mm}/{yyyy-mm-dd}-events",
) -> DataFrame:
    """Log rows of the files one run date names, chosen by filling a path template.

    The prefix filter on ``source_file`` is pushed into the Parquet scan, so row groups of other
    dates are skipped by their statistics.
    """
    from tunestar.sources.files import render_template

    prefix = render_template(template, run_date)
    return load_log(spark, root).where(F.col("source_file").startswith(prefix))


# --- prices ------------------------------------------------------------------------------------

_PRICE_COLS = ("symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "fetched_at")


def latest_price_rows(prices: DataFrame) -> DataFrame:
    """One row per (symbol, date): the latest pulled row, ties broken by the greater values."""
    order = F.struct("fetched_at", "close", "adj_close", "volume", "open", "high", "low")
    picked = prices.groupBy("symbol", "date").agg(F.max_by(F.struct(*_PRICE_COLS), order).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in _PRICE_COLS])


def price_latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The price series cleaned to one row per ticker and day, the latest pull winning."""
    return latest_price_rows(load_prices(spark, root))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return per ticker and day over the cleaned series.

    ``prev_close`` is the close of the ticker's previous available day (days may be missing);
    the window is per ticker, whose series holds one row per day.
    """
    latest = latest_price_rows(prices).select("symbol", "date", "close")
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    with_prev = latest.withColumn("prev_date", F.lag("date").over(by_symbol)).withColumn(
        "prev_close", F.lag("close").over(by_symbol)
    )
    return with_prev.withColumn("daily_return", F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0))


def price_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day: close, the previous available day's close and the relative change."""
    return daily_returns(load_prices(spark, root)).select(
        "symbol", "date", "close", "prev_date", "prev_close", "daily_return"
    )


def missing_price_days(prices: DataFrame) -> DataFrame:
    """Calendar days between each ticker's first and last row that have no row at all."""
    spans = prices.where(F.col("date").isNotNull()).groupBy("symbol").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    calendar = spans.select("symbol", F.explode(F.sequence("_first", "_last")).alias("missing_day"))
    present = prices.select("symbol", F.col("date").alias("missing_day")).distinct()
    return calendar.join(present, ["symbol", "missing_day"], "left_anti")


def price_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the price series: per ticker, the calendar days inside its span with no price row."""
    return missing_price_days(load_prices(spark, root))


def prior_day_rows(prices: DataFrame, day: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Rows of the listed symbols (all when ``None``) dated the calendar day before ``day``."""
    rows = prices.where(F.col("date") == previous_day(F.lit(day)))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    return rows


def prior_day_prices(
    spark: SparkSession, root: str, day: str = "2019-01-01", symbols: Sequence[str] | None = None
) -> DataFrame:
    """Price rows of the chosen tickers for the day before ``day``; repeats and corrections kept."""
    return prior_day_rows(load_prices(spark, root), day, symbols).select(*_PRICE_COLS)


# --- SQL statements of the same results, for checking --------------------------------------------

_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_LOG_FIELDS_SQL = ", ".join(LOG_FIELDS)

PLAY_EVENTS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

PLAYS_BY_HOUR_SQL = """
SELECT hour(make_timestamp(ts * 1000))::INT AS hour, level, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY ALL
"""

LEVEL_SHARE_BY_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT userId) AS listeners, count(*) AS plays
FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1
"""

EVENT_CALENDAR_PARTS_SQL = """
SELECT ts, make_timestamp(ts * 1000) AS start_time,
  make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS start_second,
  hour(make_timestamp(ts * 1000))::INT AS hour, day(make_timestamp(ts * 1000))::INT AS day,
  weekofyear(make_timestamp(ts * 1000))::INT AS week, month(make_timestamp(ts * 1000))::INT AS month,
  year(make_timestamp(ts * 1000))::INT AS year,
  (dayofweek(make_timestamp(ts * 1000)) + 1)::INT AS weekday_sun1,
  dayofweek(make_timestamp(ts * 1000))::INT AS weekday_sun0,
  (isodow(make_timestamp(ts * 1000)) - 1)::INT AS weekday_mon0
FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

SONGPLAY_HASH_KEY_SQL = """
SELECT sessionId, ts, make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS start_time,
  md5(CAST(sessionId AS VARCHAR)
      || strftime(make_timestamp(floor(ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S'))
    AS songplay_id
FROM listen_events WHERE page = 'NextSong'
"""

DENSE_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
    itemInSession NULLS FIRST, source_file NULLS FIRST) AS row_id,
  ts, sessionId, itemInSession, source_file
FROM listen_events WHERE page = 'NextSong'
"""

USER_LEVEL_HISTORY_SQL = """
WITH ev AS (
  SELECT userId AS user_id, level, ts, source_file, sessionId, itemInSession FROM listen_events
  WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL),
o AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, source_file NULLS FIRST,
    sessionId NULLS FIRST, itemInSession NULLS FIRST, level) AS prev FROM ev),
s AS (SELECT * FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, ts AS valid_from,
  lead(ts) OVER (PARTITION BY user_id ORDER BY ts, source_file NULLS FIRST, sessionId NULLS FIRST,
    itemInSession NULLS FIRST, level) AS valid_to
FROM s
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, max(CASE WHEN userId <> '' THEN userId END) AS user_id, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
  max(ts) - min(ts) AS span_ms
FROM (SELECT DISTINCT {_LOG_FIELDS_SQL} FROM listen_events WHERE sessionId IS NOT NULL)
GROUP BY sessionId
"""

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT sessionId, itemInSession, ts, userId, page, count(*) AS copies,
  count(DISTINCT source_file) AS files
FROM listen_events GROUP BY {_LOG_FIELDS_SQL} HAVING count(*) > 1
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE delay > 0) AS late_rows,
  coalesce(max(delay) FILTER (WHERE delay > 0), 0)::INT AS max_days_late
FROM (SELECT source_file,
        CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE)
          - {_DAY} AS delay
      FROM listen_events)
GROUP BY source_file
"""

LOG_DAY_SLICE_SQL = """
SELECT * FROM listen_events WHERE starts_with(source_file, 'log_data/2019/01/2019-01-05-events')
"""

PRICE_LATEST_ROWS_SQL = """
SELECT symbol, date, open, high, low, close, adj_close, volume, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST,
    close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM daily_prices) WHERE rn = 1
"""

PRIOR_DAY_PRICES_SQL = """
SELECT symbol, date, open, high, low, close, adj_close, volume, fetched_at
FROM daily_prices WHERE date = DATE '2018-12-31'
"""

PRICE_DAILY_RETURNS_SQL = f"""
SELECT symbol, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
  CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w END - 1.0 AS daily_return
FROM ({PRICE_LATEST_ROWS_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

PRICE_MISSING_DAYS_SQL = """
WITH spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM daily_prices
               WHERE date IS NOT NULL GROUP BY symbol),
calendar AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_day
             FROM spans)
SELECT c.symbol, c.missing_day FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.symbol = c.symbol AND p.date = c.missing_day)
"""

PLAYS_CUBE_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level, gender,
  CAST(grouping_id(CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE), level, gender) AS INT)
    AS grouping_id,
  count(*) AS plays, sum(CAST(length AS DECIMAL(26,10))) AS listened_seconds
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY CUBE (CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE), level, gender)
"""
