"""One id for all catalog entries of the same recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import plain_text
from tunestar.operators.components import connected_components
from tunestar.plans.inputs import load_catalog
from tunestar.session import checkpoint_root

SAME_DURATION = 0.005
# Above this many seconds neighbouring doubles lie further apart than any useful tolerance.
LONGEST = 1e12


def recording_links(catalog: DataFrame, tolerance: float = SAME_DURATION) -> DataFrame:
    """Pairs of song ids ``a``, ``b`` that connect all ids of each recording.

    Rows name the same recording if title and artist agree in plain form and the durations differ by less
    than ``tolerance`` seconds.  Durations are dealt into cells half as wide: rows of one cell always agree,
    and of two cells only the closest rows need comparing.  So a title with very many entries is spread over
    its cells and never paired with itself.
    """
    cell = F.floor(F.col("duration") / (tolerance / 2))
    rows = catalog.where(F.abs("duration") < LONGEST).select(
        "song_id", plain_text("title").alias("title"), plain_text("artist_name").alias("artist"), "duration",
    ).dropna().withColumn("cell", cell)
    key = ["title", "artist", "cell"]
    cells = rows.groupBy(*key).agg(
        F.min("song_id").alias("id"), F.min("duration").alias("shortest"), F.max("duration").alias("longest")
    )
    inside = rows.join(cells, key).select(F.col("song_id").alias("a"), F.col("id").alias("b"))
    # Rounding can put two rows that agree three cells apart.
    ahead = cells.select("title", "artist", F.explode(F.array(*[F.col("cell") + i for i in (1, 2, 3)])).alias("cell"),
                         F.col("id").alias("a"), F.col("longest").alias("from"))
    across = ahead.join(cells, key).where(F.col("shortest") - F.col("from") < tolerance)
    return inside.union(across.select("a", F.col("id").alias("b"))).where("a <> b").distinct()


def canonical_ids(catalog: DataFrame, tolerance: float = SAME_DURATION) -> DataFrame:
    """Each song id with the smallest id of its recording and how many ids that recording has."""
    checkpoint_root(catalog.sparkSession)
    roots = connected_components(recording_links(catalog, tolerance)).withColumnRenamed("node", "song_id")
    songs = catalog.select("song_id").dropna().distinct().join(roots, "song_id", "left").select(
        "song_id", F.coalesce("root", "song_id").alias("canonical_id")
    )
    sizes = songs.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("group_size"))
    return songs.join(sizes, "canonical_id").select("song_id", "canonical_id", "group_size")


def canonical_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """The id that stands for each song's recording, so that a play matches it once."""
    return canonical_ids(load_catalog(spark, root))


# --- SQL statement of the same result ------------------------------------------------------------

CANONICAL_SONG_IDS_SQL = r"""
WITH RECURSIVE plain AS (
  SELECT DISTINCT song_id, duration,
    trim(regexp_replace(lower(title), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS title,
    trim(regexp_replace(lower(artist_name), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS artist
  FROM song_catalog WHERE song_id IS NOT NULL),
links AS (
  SELECT DISTINCT x.song_id AS a, y.song_id AS b FROM plain x JOIN plain y
    ON x.title = y.title AND x.artist = y.artist AND abs(x.duration - y.duration) < 0.005 AND x.song_id <> y.song_id),
reached AS (
  SELECT DISTINCT song_id AS a, song_id AS b FROM plain
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS song_id, min(b) AS canonical_id, count(*) AS group_size FROM reached GROUP BY a
"""
