"""Catalog matching: exact keys, fan-out, one-hit lookups and match flags."""

from tunestar.operators.matching import (
    find_song,
    flag_matched,
    match_first,
    match_inner,
    match_left,
    match_title_artist,
)

# Made-up catalog and plays for the test.
CATALOG = [
    ("SOA", "ARA", "Night Song", "The Band", 200.12345),
    ("SOB", "ARB", "Night Song", "The Band", 200.12345),  # second record with the same match key
    ("SOC", "ARC", "Day", "Solo", 100.0),
    ("SOD", "ARD", None, "Solo", 100.0),
]
PLAYS = [
    (1, "Night Song", "The Band", 200.12345),
    (2, "night song", "The Band", 200.12345),  # differs in case
    (3, "Night Song", "The Band", 200.12346),  # differs in the fifth decimal
    (4, None, "Solo", 100.0),  # NULL never matches
    (5, "Day", "Solo ", 100.0),  # trailing space on the artist
    (6, "Day", "Solo", 100.0),
]


def _frames(spark):
    catalog = spark.createDataFrame(CATALOG, "song_id string, artist_id string, title string, artist_name string, duration double")
    plays = spark.createDataFrame(PLAYS, "id int, song string, artist string, length double")
    return catalog, plays


def test_inner_and_left_match(spark):
    catalog, plays = _frames(spark)
    inner = sorted((r["id"], r["song_id"]) for r in match_inner(plays, catalog).collect())
    assert inner == [(1, "SOA"), (1, "SOB"), (6, "SOC")]
    left = sorted((r["id"], r["song_id"] or "") for r in match_left(plays, catalog).collect())
    assert left == [(1, "SOA"), (1, "SOB"), (2, ""), (3, ""), (4, ""), (5, ""), (6, "SOC")]


def test_first_match_never_multiplies(spark):
    catalog, plays = _frames(spark)
    songs = catalog.select("song_id", "title", "artist_id", "duration")
    artists = catalog.select("artist_id", "artist_name")
    got = sorted((r["id"], r["song_id"], r["artist_id"]) for r in match_first(plays, songs, artists).collect())
    assert got == [(1, "SOA", "ARA"), (2, None, None), (3, None, None), (4, None, None), (5, None, None), (6, "SOC", "ARC")]


def test_title_artist_match_ignores_length(spark):
    catalog, plays = _frames(spark)
    got = sorted((r["id"], r["song_id"]) for r in match_title_artist(plays, catalog).collect())
    assert got == [(1, "SOA"), (1, "SOB"), (3, "SOA"), (3, "SOB"), (6, "SOC")]


def test_flag_matched_keeps_each_play_once(spark):
    catalog, plays = _frames(spark)
    got = sorted((r["id"], r["matched"]) for r in flag_matched(plays, catalog).collect())
    assert got == [(1, True), (2, False), (3, False), (4, False), (5, False), (6, True)]


def test_find_song(spark):
    catalog, _ = _frames(spark)
    got = sorted(tuple(r) for r in find_song(catalog, "Night Song", "The Band", 200.12345).collect())
    assert got == [("SOA", "ARA"), ("SOB", "ARB")]
    assert find_song(catalog, "Night Song", "The Band", 200.1234).count() == 0


def test_salted_match_gives_the_same_rows(spark):
    catalog, plays = _frames(spark)
    hot = plays.unionByName(plays).unionByName(plays).repartition(3)
    for how in (match_left, match_inner):
        plain = sorted((tuple(r) for r in how(hot, catalog).collect()), key=repr)
        salted = sorted((tuple(r) for r in how(hot, catalog, salt_buckets=4).collect()), key=repr)
        assert plain == salted
