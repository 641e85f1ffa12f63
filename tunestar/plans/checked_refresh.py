"""Refresh stored dimensions and gate each one with the caller's own check queries."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.quality import enforce, first_value_check
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.jobs import load_dimension, new_namespace, run_in_parallel
from tunestar.plans.star import (
    ARTISTS_DIM_DISTINCT_SQL,
    SONGS_DIM_DISTINCT_SQL,
    TIME_DIM_FROM_FACT_SQL,
    USERS_DIM_PLAYS_SQL,
    build_artists_distinct,
    build_songplays_hashed,
    build_songs_distinct,
    build_time_from_fact,
    build_users_plays,
)
from tunestar.schemas import ARTISTS, SONGS, TIME, USERS

#: Each dimension with its key and how it is loaded.
DIMENSIONS = {
    "users": (USERS, "user_id", "replace"),
    "songs": (SONGS, "song_id", "replace"),
    "artists": (ARTISTS, "artist_id", "merge"),
    "time": (TIME, "start_time", "replace"),
}


def key_checks(key: str) -> list[tuple[str, float]]:
    """The checks that every dimension gets unless others are given: not empty, keys present, keys unique."""
    return [
        ("SELECT count(*) FROM {}", 0),
        (f"SELECT avg(CASE WHEN {key} IS NULL THEN 1.0D ELSE 0.0D END) FROM {{}}", 1),
        (f"SELECT CAST(count(*) > 0 AS INT) FROM (SELECT {key} FROM {{}} WHERE {key} IS NOT NULL "
         f"GROUP BY {key} HAVING count(*) > 1)", 1),
    ]


def run_checks(spark: SparkSession, name: str, table: str, checks: Sequence[tuple[str, object]]) -> DataFrame:
    """Run check queries over a stored table; ``{}`` in a query stands for the table.

    One row per check, numbered from 1: the value it observed and whether it passed.
    """
    reports = [
        first_value_check(spark, sql.replace("{}", table), failure).select(
            F.lit(name).alias("table_name"), F.lit(i).alias("check_no"), F.col("observed").cast("double"), "passed"
        )
        for i, (sql, failure) in enumerate(checks, 1)
    ]
    return reduce(DataFrame.unionByName, reports)


def refresh_checked(
    spark: SparkSession, namespace: str, folder: str, batches: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[tuple[str, object]]] | None = None, strict: bool = False,
) -> DataFrame:
    """Load each dimension's batch into its stored table, creating it if missing, then check the table.

    ``checks`` gives, per table, queries with the value that means failure; tables without an entry get
    :func:`key_checks`.  All checks are reported, also after a failure; with ``strict`` the first failed one
    raises.
    """
    checks = checks or {}

    def load(name: str) -> None:
        spec, key, mode = DIMENSIONS[name]
        version = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
        load_dimension(spark, f"{namespace}.{name}", spec, batches[name], mode, key, version, match_null=True)

    run_in_parallel(*[lambda name=name: load(name) for name in batches])
    reports = [
        run_checks(spark, name, f"{namespace}.{name}", checks.get(name) or key_checks(DIMENSIONS[name][1]))
        for name in batches
    ]
    return enforce(reduce(DataFrame.unionByName, reports), strict)


def checked_dimension_refresh(
    spark: SparkSession, root: str, checks: Mapping[str, Sequence[tuple[str, object]]] | None = None,
    strict: bool = False,
) -> DataFrame:
    """The four dimensions loaded into new tables, each with the outcome of its checks."""
    namespace, folder = new_namespace(spark, "checked_refresh")
    catalog, log = load_catalog(spark, root), load_log(spark, root)
    batches = {
        "users": build_users_plays(log),
        "songs": build_songs_distinct(catalog),
        "artists": build_artists_distinct(catalog),
        "time": build_time_from_fact(build_songplays_hashed(log, catalog)),
    }
    return refresh_checked(spark, namespace, f"{folder}/versions", batches, checks, strict)


# --- SQL statement of the same result ------------------------------------------------------------

def _checks_sql(name: str, key: str, table: str) -> str:
    return f"""
SELECT '{name}' AS table_name, 1 AS check_no, CAST(count(*) AS DOUBLE) AS observed, count(*) > 0 AS passed FROM ({table})
UNION ALL SELECT '{name}', 2, avg(CAST({key} IS NULL AS INT)), coalesce(avg(CAST({key} IS NULL AS INT)) <> 1, true)
FROM ({table})
UNION ALL SELECT '{name}', 3, CAST(count({key}) > count(DISTINCT {key}) AS INT), count({key}) = count(DISTINCT {key})
FROM ({table})"""


CHECKED_DIMENSION_REFRESH_SQL = " UNION ALL ".join([
    _checks_sql("users", "user_id", USERS_DIM_PLAYS_SQL), _checks_sql("songs", "song_id", SONGS_DIM_DISTINCT_SQL),
    _checks_sql("artists", "artist_id", ARTISTS_DIM_DISTINCT_SQL),
    _checks_sql("time", "start_time", TIME_DIM_FROM_FACT_SQL),
])
