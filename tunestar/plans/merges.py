"""Keep stored dimensions current, batch by batch, and report what each batch changed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import path_date, utc_date
from tunestar.operators.filters import filter_user_plays
from tunestar.operators.merging import CHANGE, CHANGED, NEW, UNCHANGED, batch_winners, merge_by_key
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.jobs import RELATIONAL_USERS, new_namespace, run_in_parallel
from tunestar.plans.star import ARTIST_RENAMES, catalog_order, log_order
from tunestar.schemas import ARTISTS, SONGS, TableSpec
from tunestar.session import work_dir
from tunestar.sinks.tables import create_table, rewrite_table

BATCH_DAY = "batch_day"
MERGE_REPORT = "table_name string, batch_day date, new_keys bigint, changed_keys bigint, unchanged_keys bigint"


@dataclass(frozen=True)
class MergeRule:
    """A table, its key, and which columns keep their first value; the others take the last."""

    spec: TableSpec
    key: str
    keep: tuple[str, ...] = ()

    @property
    def take(self) -> list[str]:
        return [c for c in self.spec.columns if c != self.key and c not in self.keep]


SONGS_FIRST = MergeRule(SONGS, "song_id", tuple(c for c in SONGS.columns if c != "song_id"))
ARTISTS_LAST = MergeRule(ARTISTS, "artist_id")
USERS_BY_COLUMN = MergeRule(RELATIONAL_USERS, "user_id", ("first_name",))


def merge_winners(spark: SparkSession, table: str, rule: MergeRule, winners: DataFrame, folder: str) -> dict[str, int]:
    """Merge one row per key into a stored table, creating it if missing; returns keys by what happened.

    The new contents go to ``folder``, which must not exist yet, and the table is pointed there.  What
    happened to each key is stored beside its row, so counting it reads one small column.
    """
    create_table(spark, table, rule.spec.ddl)
    merged = merge_by_key(spark.table(table), winners, [rule.key], rule.keep)
    rewrite_table(spark, table, merged, folder)
    changes = spark.read.schema(f"{CHANGE} string").parquet(folder).where(F.col(CHANGE).isNotNull())
    return dict(changes.groupBy(CHANGE).count().collect())


def merge_batch(
    spark: SparkSession, table: str, rule: MergeRule, batch: DataFrame, order: Sequence[str] | Column, folder: str
) -> dict[str, int]:
    """Merge any batch into a stored table; ``order`` ranks the batch's rows from first to last.

    Rows with a NULL key are skipped.  Merging the same batch twice in a row changes nothing the second
    time.
    """
    ranked = order if isinstance(order, Column) else F.struct(*order)
    winners = batch_winners(batch, [rule.key], ranked, rule.keep, rule.take)
    return merge_winners(spark, table, rule, winners, folder)


def merge_daily(
    spark: SparkSession, table: str, rule: MergeRule, rows: DataFrame, day: Column, order: Column, folder: str
) -> list[tuple[date | None, dict[str, int]]]:
    """Merge ``rows`` into a stored table day by day, in date order; the changes of each day.

    The winners of all days are found in one pass and stored by day, so each merge reads its own day only.
    """
    daily = batch_winners(rows.withColumn(BATCH_DAY, F.coalesce(day.cast("string"), F.lit(""))),
                          [BATCH_DAY, rule.key], order, rule.keep, rule.take)
    daily.repartition(BATCH_DAY, rule.key).write.partitionBy(BATCH_DAY).parquet(f"{folder}/batches")
    batches = spark.read.schema(f"{rule.spec.ddl}, {BATCH_DAY} string").parquet(f"{folder}/batches")
    days = [row[0] for row in batches.select(BATCH_DAY).distinct().orderBy(BATCH_DAY).collect()]
    changes = []
    for name in days:
        winners = batches.where(F.col(BATCH_DAY).eqNullSafe(name)).drop(BATCH_DAY)
        version = f"{folder}/{rule.spec.name}-{uuid.uuid4().hex[:12]}"
        changes.append((date.fromisoformat(name) if name else None, merge_winners(spark, table, rule, winners, version)))
    return changes


def merge_star_daily(spark: SparkSession, namespace: str, catalog: DataFrame, log: DataFrame, folder: str) -> DataFrame:
    """Bring the stored songs, artists and users of ``namespace`` up to date; what each day's batch changed.

    Catalog records form batches by the day their file arrived, plays by the day their log file names.
    Songs keep their first row, artists take their last, and users keep their first name and take the rest.
    The tables may hold rows already.
    """
    arrival = utc_date("file_modified")
    artists = catalog.select("*", *[F.col(a).alias(b) for a, b in ARTIST_RENAMES if a != b])
    plays = filter_user_plays(log)
    users = plays.select(
        "*", F.col("userId").try_cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    jobs = [
        (SONGS_FIRST, catalog, arrival, catalog_order(catalog)),
        (ARTISTS_LAST, artists, arrival, catalog_order(catalog)),
        (USERS_BY_COLUMN, users, path_date("source_file"), log_order(plays)),
    ]
    found: dict[str, list] = {}

    def merge(rule: MergeRule, rows: DataFrame, day: Column, order: Column) -> None:
        name = rule.spec.name
        found[name] = merge_daily(spark, f"{namespace}.{name}", rule, rows, day, order, f"{folder}/{name}")

    run_in_parallel(*[lambda job=job: merge(*job) for job in jobs])
    rows = [
        (name, day, *(counts.get(change, 0) for change in (NEW, CHANGED, UNCHANGED)))
        for name, days in found.items() for day, counts in days
    ]
    return spark.createDataFrame(rows, MERGE_REPORT)


def relational_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    """Songs, artists and users loaded day by day into empty tables; keys that each day changed."""
    namespace, _ = new_namespace(spark, "daily_merge")
    return merge_star_daily(
        spark, namespace, load_catalog(spark, root), load_log(spark, root), work_dir(spark, "daily_merge_versions")
    )


# --- SQL statement of the same result ------------------------------------------------------------
# The state of a key after each of its batches follows from all its rows up to then.

_CATALOG_RANK = """file_modified NULLS FIRST, source_file NULLS FIRST, num_songs NULLS FIRST,
  artist_id NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST, artist_location NULLS FIRST,
  artist_name NULLS FIRST, song_id NULLS FIRST, title NULLS FIRST, duration NULLS FIRST, year NULLS FIRST"""
_LOG_RANK = "source_file NULLS FIRST, ts NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method",
    "page", "registration", "sessionId", "song", "status", "userAgent", "userId"))


def _daily_sql(name: str, key: str, day: str, source: str, rank: str, first: str, last: str) -> str:
    """Rows of one table: each key's state after every batch, compared with the state before."""
    return f"""
SELECT '{name}' AS table_name, batch_day, count(*) FILTER (before IS NULL) AS new_keys,
  count(*) FILTER (before IS NOT NULL AND before IS DISTINCT FROM state) AS changed_keys,
  count(*) FILTER (before IS NOT NULL AND before IS NOT DISTINCT FROM state) AS unchanged_keys
FROM (
  SELECT *, lag(state) OVER (PARTITION BY k ORDER BY batch_day) AS before FROM (
    SELECT k, batch_day, row(first_value(f) OVER (PARTITION BY k ORDER BY place), l) AS state, latest FROM (
      SELECT {key} AS k, {day} AS batch_day, {first} AS f, {last} AS l,
        row_number() OVER (PARTITION BY {key} ORDER BY {rank}) AS place,
        row_number() OVER (PARTITION BY {key}, {day} ORDER BY {rank}) =
          count(*) OVER (PARTITION BY {key}, {day}) AS latest
      FROM {source} WHERE {key} IS NOT NULL))
  WHERE latest)
GROUP BY batch_day"""


RELATIONAL_DAILY_MERGE_SQL = " UNION ALL ".join([
    _daily_sql("songs", "song_id", "CAST(file_modified AS DATE)", "song_catalog", _CATALOG_RANK,
               "row(title, artist_id, year, duration)", "0"),
    _daily_sql("artists", "artist_id", "CAST(file_modified AS DATE)", "song_catalog", _CATALOG_RANK, "0",
               "row(artist_name, artist_location, artist_latitude, artist_longitude)"),
    _daily_sql("users", "CAST(userId AS BIGINT)",
               "CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE)",
               "(SELECT * FROM listen_events WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+'))",
               _LOG_RANK, "row(firstName)", "row(lastName, gender, level)"),
])
