"""Matching plays to catalog records.

The match key is ``song = title AND artist = artist_name AND length = duration``: exact,
case-sensitive, a double compared for equality, and NULL never matching.

Join strategy: the play side is the large one and the catalog side is keyed; Spark broadcasts the
catalog projection when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides on the match key, where adaptive skew-join splitting handles the few
very popular songs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TITLE, _ARTIST, _DURATION = "_m_title", "_m_artist", "_m_duration"


def _catalog_side(catalog: DataFrame, keep: Sequence[str], with_duration: bool = True) -> DataFrame:
    cols = [F.col("title").alias(_TITLE), F.col("artist_name").alias(_ARTIST)]
    cond = F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    if with_duration:
        cols.append(F.col("duration").alias(_DURATION))
        cond = cond & F.col("duration").isNotNull()
    return catalog.where(cond).select(*cols, *[F.col(c) for c in keep])


def _condition(plays: DataFrame, side: DataFrame, with_duration: bool = True):
    cond = (plays["song"] == side[_TITLE]) & (plays["artist"] == side[_ARTIST])
    if with_duration:
        cond = cond & (plays["length"] == side[_DURATION])
    return cond


def _join(plays, catalog, keep, how, with_duration=True, salt_buckets=None) -> DataFrame:
    side = _catalog_side(catalog, keep, with_duration)
    if not salt_buckets:
        joined = plays.join(side, _condition(plays, side, with_duration), how)
        return joined.drop(_TITLE, _ARTIST, _DURATION)
    # Salted join: plays are dealt round-robin into ``salt_buckets`` salts and every catalog row
    # is repeated once per salt, so one very popular song is matched by many tasks.
    salted = plays.withColumn("_m_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salt_buckets)))
    side = side.withColumn("_m_salt_c", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1).cast("long"))))
    cond = _condition(salted, side, with_duration) & (salted["_m_salt"] == side["_m_salt_c"])
    joined = salted.join(side, cond, how)
    return joined.drop(_TITLE, _ARTIST, _DURATION, "_m_salt", "_m_salt_c")


def match_inner(
    log: DataFrame, catalog: DataFrame, keep: Sequence[str] = ("song_id", "artist_id"),
    salt_buckets: int | None = None,
) -> DataFrame:
    """One row per (log row, catalog row) pair that matches; unmatched log rows are dropped.

    ``salt_buckets`` spreads each match key over that many tasks (see :func:`match_left`).
    """
    return _join(log, catalog, keep, "inner", salt_buckets=salt_buckets)


def match_left(
    plays: DataFrame, catalog: DataFrame, keep: Sequence[str] = ("song_id", "artist_id"),
    salt_buckets: int | None = None,
) -> DataFrame:
    """Every play, once per matching catalog row, or once with NULL catalog columns.

    By default hot keys are left to adaptive skew-join splitting.  With ``salt_buckets`` the join
    is salted explicitly: the catalog projection grows by that factor and a key holding a large
    share of all plays is split over that many tasks, with or without adaptive execution.
    """
    return _join(plays, catalog, keep, "left", salt_buckets=salt_buckets)


def match_title_artist(plays: DataFrame, catalog: DataFrame, keep: Sequence[str] = ("song_id", "duration")) -> DataFrame:
    """Looser inner match on title and artist name only, ignoring the length."""
    return _join(plays, catalog, keep, "inner", with_duration=False)


def flag_matched(plays: DataFrame, catalog: DataFrame, name: str = "matched") -> DataFrame:
    """Each play exactly once with a boolean telling whether any catalog row matches it.

    The catalog is reduced to its distinct match keys first, so the join cannot multiply plays.
    """
    keys = (
        _catalog_side(catalog, ())
        .distinct()
        .withColumn("_m_hit", F.lit(True))
    )
    joined = plays.join(keys, _condition(plays, keys), "left")
    return joined.withColumn(name, F.coalesce(F.col("_m_hit"), F.lit(False))).drop(
        _TITLE, _ARTIST, _DURATION, "_m_hit"
    )


def first_match_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per match key with the lowest ``(song_id, artist_id)`` among dimension hits.

    ``songs`` carries song_id, title, artist_id, duration; ``artists`` carries artist_id and
    artist_name.  They are joined on artist_id, then reduced per (title, artist_name, duration).
    A NULL id sorts after every id, so a hit with a real song id is preferred.
    """
    pairs = (
        songs.select("song_id", "title", "artist_id", "duration").distinct()
        .join(artists.select("artist_id", "artist_name").distinct(), "artist_id")
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
    )
    return pairs.groupBy(
        F.col("title").alias(_TITLE), F.col("artist_name").alias(_ARTIST), F.col("duration").alias(_DURATION)
    ).agg(
        F.min_by(
            F.struct("song_id", "artist_id"),
            F.struct(F.col("song_id").isNull(), "song_id", F.col("artist_id").isNull(), "artist_id"),
        ).alias("_m_best")
    )


def match_first(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each play exactly once, with the lowest matching (song_id, artist_id) or NULLs."""
    best = first_match_keys(songs, artists)
    joined = plays.join(best, _condition(plays, best), "left")
    return (
        joined.withColumn("song_id", F.col("_m_best.song_id"))
        .withColumn("artist_id", F.col("_m_best.artist_id"))
        .drop(_TITLE, _ARTIST, _DURATION, "_m_best")
    )


def find_song(catalog: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Distinct (song_id, artist_id) of catalog rows with exactly this title, artist and duration."""
    return (
        catalog.where(
            (F.col("title") == F.lit(title))
            & (F.col("artist_name") == F.lit(name))
            & (F.col("duration") == F.lit(duration))
        )
        .select("song_id", "artist_id")
        .distinct()
    )
