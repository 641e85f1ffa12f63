"""Queries about how plays match the catalog: pairings, coverage and catalog key problems.

Counting queries pre-aggregate plays by their match key before joining the catalog, so a very
popular song is combined map-side into one row per task instead of being shuffled play by play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import path_date, plain_text
from tunestar.operators.filters import filter_plays
from tunestar.operators.matching import (
    find_song,
    flag_matched,
    match_first,
    match_inner,
    match_left,
    match_title_artist,
)
from tunestar.operators.similarity import similar_texts
from tunestar.plans.inputs import load_catalog, load_log
from tunestar.plans.star import first_match_dimensions

PLAY_ID_COLS = ("sessionId", "itemInSession", "ts", "userId")


def plays_match_inner(spark: SparkSession, root: str) -> DataFrame:
    """Every (log row, catalog row) pair with the exact title, artist name and length."""
    pairs = match_inner(load_log(spark, root), load_catalog(spark, root))
    return pairs.select(*PLAY_ID_COLS, "page", "song_id", "artist_id")


def plays_match_left(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the ids of each matching catalog row, or NULL ids when none matches."""
    matched = match_left(filter_plays(load_log(spark, root)), load_catalog(spark, root))
    return matched.select(*PLAY_ID_COLS, "song_id", "artist_id")


def plays_match_first(spark: SparkSession, root: str) -> DataFrame:
    """Every play once, with the lowest (song_id, artist_id) hit through the dimensions."""
    songs, artists = first_match_dimensions(load_catalog(spark, root))
    matched = match_first(filter_plays(load_log(spark, root)), songs, artists)
    return matched.select(*PLAY_ID_COLS, "song_id", "artist_id")


def plays_match_title_artist(spark: SparkSession, root: str) -> DataFrame:
    """Plays paired with catalog rows on title and artist name alone."""
    pairs = match_title_artist(filter_plays(load_log(spark, root)), load_catalog(spark, root))
    return pairs.select("sessionId", "itemInSession", "ts", "length", "song_id", "duration")


def default_song_probe(catalog: DataFrame) -> DataFrame:
    """Title, artist name and duration of the complete catalog row with the smallest song id."""
    complete = catalog.where(
        F.col("song_id").isNotNull() & F.col("title").isNotNull()
        & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    )
    return complete.orderBy("song_id", "title", "artist_name", "duration").limit(1).select(
        "title", "artist_name", "duration"
    )


def find_song_ids(
    spark: SparkSession,
    root: str,
    title: str | None = None,
    name: str | None = None,
    duration: float | None = None,
) -> DataFrame:
    """Distinct (song_id, artist_id) for one title, artist name and duration.

    A parameter that isn't given is that of the complete catalog row with the smallest song id.
    """
    catalog = load_catalog(spark, root)
    if title is not None and name is not None and duration is not None:
        return find_song(catalog, title, name, duration)
    probe = default_song_probe(catalog)
    given = {"title": title, "artist_name": name, "duration": duration}
    probe = probe.withColumns({c: F.lit(value) for c, value in given.items() if value is not None})
    hits = catalog.join(
        probe,
        (catalog["title"] == probe["title"])
        & (catalog["artist_name"] == probe["artist_name"])
        & (catalog["duration"] == probe["duration"]),
    )
    return hits.select(catalog["song_id"], catalog["artist_id"]).distinct()


def _play_key_counts(plays: DataFrame, *extra: str) -> DataFrame:
    return plays.groupBy(*extra, "song", "artist", "length").agg(F.count(F.lit(1)).alias("_plays"))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (song, artist, length) of plays no catalog row matches, with their play counts."""
    counts = _play_key_counts(filter_plays(load_log(spark, root)))
    flagged = flag_matched(counts, load_catalog(spark, root))
    return flagged.where(~F.col("matched")).select(
        "song", "artist", "length", F.col("_plays").alias("plays")
    )


def suggest_catalog_rows(plays: DataFrame, catalog: DataFrame, edits: int = 2) -> DataFrame:
    """For each (song, artist, length) of ``plays`` the catalog record that it most likely means.

    The artist must agree and the title differ by at most ``edits`` edits, both in plain form.  Fewest edits
    win, then the nearest length, then the smallest ids; a missing length or artist id comes last.  Rows
    without any candidate are left out.
    """
    asked = plays.withColumns({"plain_artist": plain_text("artist"), "plain_title": plain_text("song")})
    known = catalog.where(F.col("song_id").isNotNull()).select(
        plain_text("artist_name").alias("plain_artist"), plain_text("title").alias("other_text"),
        "duration", "song_id", "artist_id",
    ).distinct()
    pairs = similar_texts(
        asked, known.withColumnRenamed("other_text", "plain_title"), "plain_title", ["plain_artist"], edits
    )
    length_diff = F.abs(F.col("duration") - F.col("length"))
    candidate = F.struct(
        F.col("edits").alias("title_edits"), length_diff.isNull().alias("no_length"), length_diff.alias("length_diff"),
        "song_id", F.col("artist_id").isNull().alias("no_artist"), "artist_id",
    )
    found = asked.join(pairs, ["plain_artist", "plain_title"]).join(known, ["plain_artist", "other_text"])
    best = found.groupBy("song", "artist", "length", "plays").agg(F.min(candidate).alias("best"))
    return best.select(
        "song", "artist", "length", "plays", "best.song_id", "best.artist_id", "best.title_edits", "best.length_diff"
    )


def catalog_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest catalog record for every play identity that matches none exactly."""
    return suggest_catalog_rows(unmatched_plays(spark, root), load_catalog(spark, root))


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per log file day: plays, plays matching at least one catalog row, and their share."""
    plays = filter_plays(load_log(spark, root)).withColumn("file_day", path_date("source_file"))
    flagged = flag_matched(_play_key_counts(plays, "file_day"), load_catalog(spark, root))
    daily = flagged.groupBy("file_day").agg(
        F.sum("_plays").alias("plays"),
        F.sum(F.when(F.col("matched"), F.col("_plays")).otherwise(0)).alias("matched"),
    )
    return daily.select(
        "file_day", "plays", "matched", (F.col("matched") / F.col("plays")).alias("match_rate")
    )


def song_play_counts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per catalog song id; a play counts once per song id whatever the duplicate records."""
    keyed = (
        catalog.where(F.col("song_id").isNotNull())
        .select("title", "artist_name", "duration", "song_id")
        .distinct()
    )
    counts = _play_key_counts(plays)
    joined = counts.join(
        keyed,
        (counts["song"] == keyed["title"])
        & (counts["artist"] == keyed["artist_name"])
        & (counts["length"] == keyed["duration"]),
    )
    return joined.groupBy("song_id").agg(F.sum("_plays").alias("plays"))


def top_songs_by_plays(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most played catalog songs, ties broken by the smaller song id."""
    counts = song_play_counts(filter_plays(load_log(spark, root)), load_catalog(spark, root))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "song_id", F.col("plays").cast("long"))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per catalog artist id; a play counts once per artist whatever the duplicate records.

    Plays are pre-aggregated by match key, then joined to the distinct (match key, artist_id)
    pairs of the catalog, so popular songs are combined map-side before the join.
    """
    plays = filter_plays(load_log(spark, root))
    keyed = (
        load_catalog(spark, root).where(F.col("artist_id").isNotNull())
        .select("title", "artist_name", "duration", "artist_id")
        .distinct()
    )
    counts = _play_key_counts(plays)
    joined = counts.join(
        keyed,
        (counts["song"] == keyed["title"])
        & (counts["artist"] == keyed["artist_name"])
        & (counts["length"] == keyed["duration"]),
    )
    return joined.groupBy("artist_id").agg(F.sum("_plays").alias("plays"))


def catalog_match_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog match keys shared by more than one (song_id, artist_id) pair."""
    catalog = load_catalog(spark, root).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    )
    groups = catalog.groupBy("title", "artist_name", "duration").agg(
        F.count_distinct(F.struct("song_id", "artist_id")).alias("ids"),
        F.count(F.lit(1)).alias("catalog_rows"),
    )
    return groups.where(F.col("ids") > 1)


# --- SQL statements of the same results, for checking --------------------------------------------

_MATCH_ON = "p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration"

PLAYS_MATCH_INNER_SQL = f"""
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, p.page, c.song_id, c.artist_id
FROM listen_events p JOIN song_catalog c ON {_MATCH_ON}
"""

PLAYS_MATCH_LEFT_SQL = f"""
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, c.song_id, c.artist_id
FROM listen_events p LEFT JOIN song_catalog c ON {_MATCH_ON} WHERE p.page = 'NextSong'
"""

PLAYS_MATCH_FIRST_SQL = """
WITH k AS (
  SELECT s.title, a.artist_name, s.duration, min((s.song_id, s.artist_id)) AS best
  FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalog) s
  JOIN (SELECT DISTINCT artist_id, artist_name FROM song_catalog) a ON s.artist_id = a.artist_id
  GROUP BY ALL)
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, k.best[1] AS song_id, k.best[2] AS artist_id
FROM listen_events p LEFT JOIN k
  ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
WHERE p.page = 'NextSong'
"""

PLAYS_MATCH_TITLE_ARTIST_SQL = """
SELECT p.sessionId, p.itemInSession, p.ts, p.length, c.song_id, c.duration
FROM listen_events p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
"""

FIND_SONG_IDS_SQL = """
WITH probe AS (
  SELECT title, artist_name, duration FROM song_catalog
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL
    AND duration IS NOT NULL
  ORDER BY song_id, title, artist_name, duration LIMIT 1)
SELECT DISTINCT c.song_id, c.artist_id FROM song_catalog c JOIN probe p
  ON c.title = p.title AND c.artist_name = p.artist_name AND c.duration = p.duration
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT p.song, p.artist, p.length, count(*) AS plays FROM listen_events p
WHERE p.page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE {_MATCH_ON})
GROUP BY ALL
"""

MATCH_RATE_BY_DAY_SQL = f"""
SELECT file_day, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
  count(*) FILTER (WHERE m) / count(*) AS match_rate
FROM (SELECT CAST(regexp_extract(p.source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE)
        AS file_day,
      EXISTS (SELECT 1 FROM song_catalog c WHERE {_MATCH_ON}) AS m
      FROM listen_events p WHERE p.page = 'NextSong')
GROUP BY file_day
"""

TOP_SONGS_BY_PLAYS_SQL = """
WITH counts AS (
  SELECT k.song_id, count(*) AS plays
  FROM listen_events p JOIN (SELECT DISTINCT title, artist_name, duration, song_id
                             FROM song_catalog WHERE song_id IS NOT NULL) k
    ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
  WHERE p.page = 'NextSong' GROUP BY k.song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, plays
FROM counts ORDER BY plays DESC, song_id LIMIT 10
"""

CATALOG_MATCH_KEY_COLLISIONS_SQL = """
SELECT title, artist_name, duration, count(DISTINCT (song_id, artist_id)) AS ids,
  count(*) AS catalog_rows
FROM song_catalog
WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (song_id, artist_id)) > 1
"""

ARTIST_PLAY_COUNTS_SQL = """
SELECT k.artist_id, count(*) AS plays
FROM listen_events p JOIN (SELECT DISTINCT title, artist_name, duration, artist_id
                           FROM song_catalog WHERE artist_id IS NOT NULL) k
  ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
WHERE p.page = 'NextSong' GROUP BY k.artist_id
"""
