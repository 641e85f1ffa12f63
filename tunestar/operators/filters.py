"""Row filters over the activity log and the CSV event export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import digits_only

PLAY_PAGE = "NextSong"


def filter_plays(log: DataFrame, page_col: str = "page") -> DataFrame:
    """Keep song plays: ``page`` equal to ``NextSong`` exactly. A NULL page is not a play."""
    return log.where(F.col(page_col) == F.lit(PLAY_PAGE))


def filter_user_plays(log: DataFrame, user_col: str = "userId") -> DataFrame:
    """Plays whose user id holds only digits, so it can be stored as an integer."""
    return filter_plays(log).where(digits_only(user_col))


def filter_timed_plays(log: DataFrame) -> DataFrame:
    """Plays that carry an event time."""
    return filter_plays(log).where(F.col("ts").isNotNull())


def filter_known_listeners(log: DataFrame) -> DataFrame:
    """Timed plays of identified users (user id neither NULL nor '')."""
    return filter_timed_plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
