"""Artist versions: changes, returns to earlier details, repeated deliveries and the plays under each."""

import datetime as dt

from tunestar.plans.artist_history import DETAILS, load_versions, plays_by_version
from tunestar.plans.jobs import new_namespace


def _at(hours):
    return dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_versions_open_close_and_count_plays(spark, scratch):
    details = ", ".join(f"{c} {'string' if c in ('name', 'location') else 'double'}" for c in DETAILS)
    days = [
        [("A", _at(0), "Ann", None, 1.0, None), ("A", _at(1), "Ann", None, 1.0, None), ("B", _at(0), None, None, None, None)],
        [("A", _at(30), "Ann", "Rome", 1.0, None), ("B", _at(31), None, None, None, None)],
        [("A", _at(60), "Ann", None, 1.0, None)],
    ]
    batches = [spark.createDataFrame(rows, f"artist_id string, valid_from timestamp, {details}") for rows in days]
    namespace, _ = new_namespace(spark, "versions_test")
    table = f"{namespace}.artist_versions"
    for i, batch in enumerate([*batches, *batches]):
        load_versions(spark, table, batch, f"{scratch}/{i}")

    catalog = spark.createDataFrame([("A", "Song", "Ann", 2.0)] * 2, "artist_id string, title string, artist_name string, duration double")
    times = [int(_at(h).timestamp() * 1000) for h in (-1, 0, 29, 30, 59.9, 60, 900, 900)] + [None]
    log = spark.createDataFrame([("NextSong", "Song", "Ann", 2.0, t) for t in times],
                                "page string, song string, artist string, length double, ts long")
    found = plays_by_version(spark.table(table), log, catalog).selectExpr(
        "artist_id", "unix_seconds(valid_from) a", "unix_seconds(valid_to) b", "location", "plays").collect()
    at = [int(_at(h).timestamp()) for h in (0, 30, 60)]
    assert sorted(map(tuple, found), key=str) == sorted([
        ("A", at[0], at[1], None, 2), ("A", at[1], at[2], "Rome", 2), ("A", at[2], None, None, 3), ("B", at[0], None, None, 0),
    ], key=str)
