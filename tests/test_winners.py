"""Choosing first and last rows from few candidates."""

from pyspark.sql import functions as F

from tunestar.operators.winners import first_and_last
from tunestar.plans.inputs import CATALOG_TABLE, LOG_TABLE
from tunestar.plans.jobs import relational_tables


def test_first_and_last_leaves_few_rows(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 3).cast("string").alias("user"), F.format_string("file-%d", F.floor(F.col("id") / 10_000)).alias("file"),
        F.when(F.col("id") >= 6, F.col("id")).alias("ts"), F.col("id").alias("n"),
    )
    kept = {row.n for row in first_and_last(rows, "user", "file", "ts").collect()}
    # Rows without a time tie for the first place.
    assert {0, 1, 2, 3, 4, 5, 29_997, 29_998, 29_999} <= kept and len(kept) < 20


def test_first_and_last_without_file(spark):
    rows = spark.createDataFrame([("1", "a", 5), ("1", None, 9), ("1", None, 7), ("1", "b", 3), ("1", "b", 1)], "user string, file string, ts long")
    assert {(None, 7), ("b", 3)} <= {(r.file, r.ts) for r in first_and_last(rows, "user", "file", "ts").collect()}


def test_relational_users_come_from_few_candidates(spark):
    catalog, log = spark.createDataFrame([], CATALOG_TABLE), spark.createDataFrame([], LOG_TABLE)
    users = relational_tables(catalog, log)["users"]
    assert "_is_end" in users._jdf.queryExecution().analyzed().toString()
