"""Loading the input tables with their declared schemas.

Inputs are Parquet tables named ``song_catalog``, ``listen_events``, ``event_csv_rows`` and
``daily_prices`` below one folder.  Each loader selects the declared columns with the declared
types, so a scan reads only what the query needs and a type drift fails instead of propagating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import CATALOG_SCHEMA, CSV_EVENT_SCHEMA, LOG_SCHEMA
from tunestar.session import read_table

CATALOG_TABLE = T.StructType(CATALOG_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
])
LOG_TABLE = T.StructType(LOG_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
CSV_TABLE = T.StructType(CSV_EVENT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
PRICES_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog: ten record fields plus ``source_file`` and ``file_modified``."""
    return conform(read_table(spark, root, "song_catalog"), CATALOG_TABLE)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The activity log: eighteen event fields plus ``source_file``."""
    return conform(read_table(spark, root, "listen_events"), LOG_TABLE)


def load_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the daily CSV event export, every field still text, plus ``source_file``."""
    return conform(read_table(spark, root, "event_csv_rows"), CSV_TABLE)


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticker prices."""
    return conform(read_table(spark, root, "daily_prices"), PRICES_TABLE)
