"""Plan shape: no Python functions in query plans, pushdown into scans, no single-task numbering."""

import os

import pytest

from tunestar.plans import matching, reports, star
from tunestar.plans.reports import REPEATS, flag_repeats
from tunestar.schemas import LOG_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    star.songplays_lake, star.users_dim_upsert, matching.top_songs_by_plays, matching.match_rate_by_day,
    reports.user_level_history, reports.session_summary, reports.level_share_by_day,
])
def test_no_python_functions_in_plans(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_play_filter_and_columns_reach_the_scan(spark, data_dir):
    df = reports.plays_by_hour(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<level:string,page:string,ts:bigint>" in plan


def test_fact_numbering_is_not_a_global_window(spark, data_dir):
    df = star.songplays_lake(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "row_number()" not in plan


def test_repeats_are_flagged_without_shuffling_whole_rows(spark):
    """A small table of marks flags more rows, never fewer."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    names = LOG_SCHEMA.fieldNames()
    rows = [tuple(n if name == "ts" else None for name in names) for n in [*range(3000), *range(0, 3000, 50)]]
    log = spark.createDataFrame(rows, fields)
    flagged = flag_repeats(log)
    found = flagged.where(REPEATS).groupBy("ts").count().collect()
    assert {row["ts"] for row in found if row["count"] == 2} == set(range(0, 3000, 50))
    assert len(found) < 70
    assert flag_repeats(log, 10).where(REPEATS).where("ts % 50 = 0").count() == 120
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "_fp" not in line and "_block" not in line for line in plan.splitlines())
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
