"""Load-mode queries: catalog and log batches loaded under append, replace, insert-ignore, upsert,
column-wise upsert and delete-insert rules.

Batches are the catalog's deliveries (by calendar day of arrival) or the log's daily files.  Since
every winner-picking mode is order-based and associative, loading the batches one after another
gives exactly the table a single load of their union gives; the queries use that single load, and
the tests check the equality on small batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import loads
from tunestar.operators.filters import filter_user_plays
from tunestar.operators.winners import first_and_last
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.star import ARTIST_RENAMES, SONG_COLS, catalog_order, log_order
from tunestar.schemas import SONGS
from tunestar.session import work_dir
from tunestar.sinks.tables import append_rows, create_table, ensure_namespace, replace_rows

# Catalog records delivered before this instant form the initial load; later ones a new batch.
FIRST_LOAD_CUTOFF = dt.datetime(2018, 12, 17, tzinfo=dt.timezone.utc)


def split_deliveries(catalog: DataFrame, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Catalog rows delivered before the cutoff, and those delivered from it on."""
    early = F.col("file_modified") < F.lit(cutoff)
    return catalog.where(early), catalog.where(~early)


def _song_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONG_COLS).distinct()


def _artist_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(*[F.col(a).alias(b) for a, b in ARTIST_RENAMES]).distinct()


def _songs_table(spark: SparkSession, name: str) -> str:
    out = work_dir(spark, name)
    namespace = f"{name}_{out.rsplit('-', 1)[-1]}"
    ensure_namespace(spark, namespace, out)
    table = f"{namespace}.songs"
    create_table(spark, table, SONGS.ddl)
    return table


def load_append(spark: SparkSession, root: str) -> DataFrame:
    """Songs delivered early, then the later batch appended with duplicates kept."""
    early, late = split_deliveries(load_catalog(spark, root))
    table = _songs_table(spark, "load_append")
    append_rows(spark, table, _song_rows(early))
    append_rows(spark, table, _song_rows(late))
    return spark.table(table)


def load_replace(spark: SparkSession, root: str) -> DataFrame:
    """Songs delivered early, then replaced entirely by the later batch."""
    early, late = split_deliveries(load_catalog(spark, root))
    table = _songs_table(spark, "load_replace")
    append_rows(spark, table, _song_rows(early))
    replace_rows(spark, table, _song_rows(late))
    return spark.table(table)


def _empty_like(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).limit(0)


def catalog_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """Song batches loaded so that the first row seen for a song id wins."""
    catalog = load_catalog(spark, root)
    order = [catalog_order(catalog)]
    batch = catalog.select(*SONG_COLS, F.struct(*order).alias("_order"))
    target = _empty_like(batch, batch.columns)
    return loads.load_insert_ignore(target, batch, ["song_id"], ["_order"]).select(*SONG_COLS)


def artist_upsert_last(spark: SparkSession, root: str) -> DataFrame:
    """Artist batches loaded so that the latest row for an artist id replaces every column."""
    catalog = load_catalog(spark, root)
    batch = catalog.select(*[F.col(a).alias(b) for a, b in ARTIST_RENAMES], catalog_order(catalog).alias("_order"))
    target = _empty_like(batch, batch.columns)
    names = [b for _, b in ARTIST_RENAMES]
    return loads.load_upsert(target, batch, ["artist_id"], ["_order"]).select(*names)


def user_upsert_columns(spark: SparkSession, root: str) -> DataFrame:
    """Daily user batches: first name kept from the first row, other columns from the latest."""
    plays = first_and_last(filter_user_plays(load_log(spark, root)), "userId", "source_file", "ts")
    batch = plays.select(
        F.col("userId").try_cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", log_order(plays).alias("_order"),
    )
    target = _empty_like(batch, batch.columns)
    merged = loads.load_upsert_columns(
        target, batch, ["user_id"], ["last_name", "gender", "level", "_order"], ["_order"]
    )
    return merged.select("user_id", "first_name", "last_name", "gender", "level")


def artist_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Early artist rows merged with the later batch by delete-then-insert on artist id."""
    early, late = split_deliveries(load_catalog(spark, root))
    return loads.load_delete_insert(_artist_rows(early), _artist_rows(late), ["artist_id"])


# --- SQL statements of the same results, for checking --------------------------------------------

_SONGS = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
_ARTISTS = """SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog"""
_EARLY = "file_modified < TIMESTAMPTZ '2018-12-17 00:00:00+00'"

LOAD_APPEND_SQL = f"""
{_SONGS} WHERE {_EARLY}
UNION ALL
{_SONGS} WHERE NOT ({_EARLY})
"""

LOAD_REPLACE_SQL = f"{_SONGS} WHERE NOT ({_EARLY})"

ARTIST_DELETE_INSERT_SQL = f"""
WITH t AS ({_ARTISTS} WHERE {_EARLY}), b AS ({_ARTISTS} WHERE NOT ({_EARLY}))
SELECT * FROM t WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM b WHERE artist_id IS NOT NULL)
UNION ALL SELECT * FROM b
"""
