"""Profiles build all five tables; shaping operators; JSON-path staging; raw record positions."""

import json
import os

import pytest
from pyspark.sql import functions as F
from tunestar.operators.projections import cast_to_schema, distinct_rows, limit_rows, project_rename, union_batches
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.star import build_star
from tunestar.profiles import PROFILES


@pytest.mark.parametrize("profile", sorted(PROFILES))
def test_every_profile_builds_five_tables(spark, data_dir, profile):
    root = os.path.join(data_dir, "sf0.001")
    tables = build_star(load_catalog(spark, root), load_log(spark, root), profile)
    assert sorted(tables) == ["artists", "songplays", "songs", "time", "users"]
    counts = {name: df.count() for name, df in tables.items()}
    assert all(n > 0 for n in counts.values()), counts
    if profile == "relational":
        assert tables["songs"].select("song_id").distinct().count() == counts["songs"]


def test_shaping_operators(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    assert project_rename(df, {"y": "name", "x": "id"}).columns == ["name", "id"]
    assert cast_to_schema(df, spark.createDataFrame([], "y string, x bigint").schema).dtypes == [("y", "string"), ("x", "bigint")]
    assert distinct_rows(df).count() == 2 and distinct_rows(df, ["x"]).count() == 2
    assert union_batches([df, df]).count() == 6
    assert [r["x"] for r in limit_rows(df, 1, [F.col("x").desc()]).collect()] == [2]
    with pytest.raises(Exception):
        cast_to_schema(spark.createDataFrame([("",)], "x string"), spark.createDataFrame([], "x int").schema).collect()


def test_command_line_runs_a_query(spark, data_dir, scratch):
    from tunestar.__main__ import main, resolve
    from tunestar.plans import reports

    assert resolve("plans.reports.plays_by_hour") is reports.plays_by_hour
    out = os.path.join(scratch, "by_hour")
    main(["plans.reports.plays_by_hour", "--tables", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == reports.plays_by_hour(spark, os.path.join(data_dir, "sf0.001")).count()


def test_warehouse_times_are_numbered_from_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = build_star(load_catalog(spark, root), load_log(spark, root), "warehouse")
    ids = sorted(row.time_id for row in tables["time"].select("time_id").collect())
    assert ids == list(range(1, tables["songplays"].count() + 1))
