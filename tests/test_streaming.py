"""Streaming jobs over arriving log files: each file once, restarts and reruns add nothing."""

import json
import os

import pytest

from tunestar.streaming import log_stream


def _log_file(root, day, events):
    path = os.path.join(root, "log_data", day[:4], day[5:7], f"{day}-events.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for e in events:
            fh.write(json.dumps(e) + "\n")


def _play(session, ts, user="15", first="Ann", level="free", song="S", artist="A", length=100.0):
    # A made-up play event for the test.
    return {"page": "NextSong", "sessionId": session, "ts": ts, "userId": user, "firstName": first,
            "lastName": "Lee", "gender": "F", "level": level, "song": song, "artist": artist, "length": length}


def test_fact_stream_adds_each_file_once(spark, scratch):
    incoming, target, ckpt = (os.path.join(scratch, d) for d in ("in", "fact", "ckpt"))
    catalog = spark.createDataFrame(
        [("SO1", "AR1", "S", "A", 100.0)], "song_id string, artist_id string, title string, artist_name string, duration double"
    )
    _log_file(incoming, "2018-11-01", [_play(38, 1541105830796), _play(38, 1541105830900), {"page": "Home", "ts": 1}])
    log_stream.incremental_fact_load(spark, incoming, catalog, target, ckpt)
    first = spark.read.parquet(target).collect()
    assert len(first) == 2
    assert {r["songplay_id"] for r in first} == {"87f90d1c720fc951da3ad45570d70cf9"}
    log_stream.incremental_fact_load(spark, incoming, catalog, target, ckpt)
    assert spark.read.parquet(target).count() == 2
    _log_file(incoming, "2018-11-02", [_play(39, 1541200000000, song="Other")])
    log_stream.incremental_fact_load(spark, incoming, catalog, target, ckpt)
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 3
    assert sorted((r["session_id"], r["song_id"] or "") for r in rows) == [(38, "SO1"), (38, "SO1"), (39, "")]


def test_users_and_daily_counts_streams(spark, scratch):
    incoming = os.path.join(scratch, "in")
    users_t, users_c = os.path.join(scratch, "users"), os.path.join(scratch, "users_ckpt")
    days_t, days_c = os.path.join(scratch, "days"), os.path.join(scratch, "days_ckpt")
    _log_file(incoming, "2018-11-01", [_play(1, 1541030400000, first="Ann", level="free")])

    def run():
        log_stream.users_stream_upsert(spark, incoming, users_t, users_c, files_per_batch=1)
        log_stream.daily_play_counts_stream(spark, incoming, days_t, days_c, files_per_batch=1)

    run()
    # A later file renames the user and upgrades her, and carries a late play from Nov 1.
    _log_file(incoming, "2018-11-03", [_play(2, 1541203200000, first="Anna", level="paid"),
                                       _play(2, 1541030400500, first="Anna", level="paid")])
    run()
    run()
    users = log_stream.read_versioned(spark, users_t, log_stream.USERS_SCHEMA).collect()
    assert [(r["user_id"], r["first_name"], r["level"]) for r in users] == [(15, "Ann", "paid")]
    days = sorted((r["day"].isoformat(), r["plays"]) for r in
                  log_stream.read_versioned(spark, days_t, log_stream.DAILY_PLAYS_SCHEMA).collect())
    assert days == [("2018-11-01", 2), ("2018-11-03", 1)]


@pytest.mark.parametrize("run", [log_stream.users_stream_upsert, log_stream.daily_play_counts_stream])
def test_keyed_streams_keep_few_state_partitions(spark, scratch, run):
    incoming, target, ckpt = (os.path.join(scratch, d) for d in ("in", "table", "ckpt"))
    _log_file(incoming, "2018-11-01", [_play(1, 1541030400000)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "70")
    try:
        run(spark, incoming, target, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "70"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(parts) == log_stream.STATE_PARTITIONS


def test_streaming_command_line(spark, scratch):
    from tunestar.streaming.__main__ import main

    incoming = os.path.join(scratch, "in")
    _log_file(incoming, "2018-11-01", [_play(1, 1541030400000), _play(1, 1541030400500)])
    target, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    main(["daily", "--logs", incoming, "--target", target, "--checkpoint", ckpt])
    rows = log_stream.read_versioned(spark, target, log_stream.DAILY_PLAYS_SCHEMA).collect()
    assert [(r["day"].isoformat(), r["plays"]) for r in rows] == [("2018-11-01", 2)]


def test_a_new_checkpoint_neither_loses_nor_repeats_plays(spark, scratch):
    incoming, target = os.path.join(scratch, "in"), os.path.join(scratch, "fact")
    catalog = spark.createDataFrame(
        [("SO1", "AR1", "S", "A", 100.0)], "song_id string, artist_id string, title string, artist_name string, duration double"
    )
    _log_file(incoming, "2018-11-01", [_play(1, 1541030400000)] * 2)
    log_stream.incremental_fact_load(spark, incoming, catalog, target, os.path.join(scratch, "one"))
    _log_file(incoming, "2018-11-02", [_play(2, 1541130400000)])
    _log_file(incoming, "2018-11-03", [{"page": "Home", "ts": 1}])
    for name in ("two", "three"):
        log_stream.incremental_fact_load(spark, incoming, catalog, target, os.path.join(scratch, name))
        found = log_stream.read_fact_table(spark, target).groupBy("session_id").count().collect()
        assert {r["session_id"]: r["count"] for r in found} == {1: 2, 2: 1}


def test_streams_refuse_tables_that_they_cannot_continue(spark, scratch):
    incoming, other = os.path.join(scratch, "in"), os.path.join(scratch, "other")
    _log_file(incoming, "2018-11-01", [_play(1, 1541030400000)])
    spark.range(3).write.parquet(other)
    catalog = spark.createDataFrame([], "song_id string, artist_id string, title string, artist_name string, duration double")
    with pytest.raises(ValueError, match="which log files"):
        log_stream.incremental_fact_load(spark, incoming, catalog, other, os.path.join(scratch, "c0"))
    for i, stream in enumerate((log_stream.users_stream_upsert, log_stream.daily_play_counts_stream)):
        target = os.path.join(scratch, f"table{i}")
        stream(spark, incoming, target, os.path.join(scratch, f"first{i}"))
        stream(spark, incoming, target, os.path.join(scratch, f"first{i}"))
        with pytest.raises(ValueError, match="another checkpoint"):
            stream(spark, incoming, target, os.path.join(scratch, f"second{i}"))
