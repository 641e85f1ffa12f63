"""Lookup tables from the CSV export, level history and session order, on hand-built lines."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from tunestar.plans.reports import level_history
from tunestar.schemas import CSV_EVENT_FIELDS

COLUMNS = ", ".join(f"{c} string" for c in CSV_EVENT_FIELDS) + ", source_file string"


def line(**kw):
    base = dict(artist="A", auth="Logged In", firstName="Fay", gender="F", itemInSession="0",
                lastName="Lu", length="100.5", level="free", location="Town, ST", method="PUT",
                page="NextSong", registration="1.5e+12", sessionId="7", song="S", status="200",
                ts="1545000000000", userId="15", source_file="event_data/2018-12-20-events-0000.csv")
    base.update(kw)
    return tuple(base[c] for c in CSV_EVENT_FIELDS) + (base["source_file"],)


def _brute_history(df):
    w = Window.partitionBy("userId").orderBy("ts", "source_file", "sessionId", "itemInSession", "level")
    marked = df.withColumn("prev", F.lag("level").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("level"))
    )
    w2 = Window.partitionBy("userId").orderBy("ts", "source_file", "sessionId", "itemInSession", "level")
    return marked.select(
        F.col("userId").alias("user_id"), "level", F.col("ts").alias("valid_from"),
        F.lead("ts").over(w2).alias("valid_to"),
    )


def test_level_history_matches_a_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for user in ("1", "2", "15"):
        level = "free"
        for i in range(150):
            if rnd.random() < 0.15:
                level = "paid" if level == "free" else "free"
            ts = 1_000_000 + i * rnd.choice([10, 500, 70_000])
            rows.append((user, level, ts, "f1", 1, i))
            if rnd.random() < 0.1:
                rows.append((user, level, ts, "f2", 1, i))  # a repeat delivered later
    df = spark.createDataFrame(rows, "userId string, level string, ts long, source_file string, sessionId long, itemInSession long")
    got = sorted(tuple(r) for r in level_history(df, bucket_ms=60_000).collect())
    want = sorted(tuple(r) for r in _brute_history(df).collect())
    assert got == want
