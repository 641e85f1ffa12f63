"""Scheduled runs on tiny hand-built tables: order, failure stops the backfill, reruns."""

import datetime as dt
import os

import pytest
from tunestar.plans import jobs
from tunestar.plans.inputs import CATALOG_TABLE, LOG_TABLE


def _log_row(day, ts, page="NextSong", user="7", song="S", artist="A", length=100.0):
    # A made-up event for the test.
    row = {f.name: None for f in LOG_TABLE.fields}
    row.update(page=page, ts=ts, userId=user, firstName="Ann", lastName="Lee", gender="F", level="free",
               song=song, artist=artist, length=length, sessionId=1, itemInSession=0,
               source_file=f"log_data/{day[:4]}/{day[5:7]}/{day}-events-0000.json")
    return tuple(row[f.name] for f in LOG_TABLE.fields)


def _tables(spark, folder, log_rows):
    catalog = [(1, "AR1", None, None, "", "A", "SO1", "S", 100.0, 0, "song_data/A/A/A/TR1.json",
                dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc))]
    spark.createDataFrame(catalog, CATALOG_TABLE).write.parquet(os.path.join(folder, "song_catalog.parquet"))
    spark.createDataFrame(log_rows, LOG_TABLE).write.parquet(os.path.join(folder, "listen_events.parquet"))
    return folder


def test_backfill_runs_every_day_in_order(spark, scratch):
    root = _tables(spark, scratch, [
        _log_row("2019-01-01", 1546300800000), _log_row("2019-01-02", 1546387200000, song="X"),
        _log_row("2019-01-02", 1546387200500, page="Home"),
    ])
    got = {r["table_name"]: r["row_count"] for r in jobs.hourly_backfill(spark, root).collect()}
    assert got == {"songplays": 2, "users": 1, "songs": 1, "artists": 1, "time": 2}


def test_refresh_modes(spark, scratch):
    root = _tables(spark, scratch, [_log_row("2019-01-01", 1546300800000)])
    got = [(r["run"], r["mode"], r["row_count"], r["passed"]) for r in jobs.dimension_refresh(spark, root).collect()]
    assert got == [(1, "append", 1, True), (2, "merge", 1, True), (3, "replace", 1, True)]


def test_preview_rows_are_rows_of_the_table(spark, data_dir):
    from collections import Counter

    from tunestar.plans.inputs import load_log
    from tunestar.plans.reports import preview_rows

    root = os.path.join(data_dir, "odd")
    table = Counter(tuple(r) for r in load_log(spark, root).collect())
    preview = Counter(tuple(r) for r in preview_rows(spark, root).collect())
    assert sum(preview.values()) == 5
    assert all(table[row] >= n for row, n in preview.items())


def test_source_row_ordinal_follows_stored_order(spark, data_dir):
    import duckdb

    from tunestar.plans.staging import source_row_ordinal

    root = os.path.join(data_dir, "sf0.001")
    got = sorted((r["source_file"], r["row_ordinal"], r["sessionId"], r["itemInSession"], r["ts"])
                 for r in source_row_ordinal(spark, root).collect())
    path = os.path.join(root, "listen_events.parquet")
    want = sorted(duckdb.connect().execute(
        f"SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY file_row_number) - 1, "
        f"sessionId, itemInSession, ts FROM read_parquet('{path}', file_row_number = true)"
    ).fetchall())
    assert got == want


def test_a_recorded_backfill_names_the_run_that_failed(spark, scratch):
    from tunestar.plans.inputs import load_catalog, load_log

    root = _tables(spark, scratch, [
        _log_row("2019-01-01", 1546300800000), _log_row("2019-01-02", 1546387200000, page="Home"),
        _log_row("2019-01-03", 1546473600000),
    ])
    namespace, folder = jobs.new_namespace(spark, "recorded")
    runs = jobs.recorded_backfill(spark, namespace, folder, load_log(spark, root), load_catalog(spark, root))
    assert sorted((r.run_day.day, r.status, r.empty_tables, r.songplays_rows) for r in runs.collect()) == [
        (1, "passed", None, 1), (2, "failed", "users", 1), (3, "not run", None, None)]
