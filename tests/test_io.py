"""Sources and sinks: round trips, nested folders, stray and malformed files, pruning."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import LOG_SCHEMA
from tunestar.sinks.tables import ensure_namespace, read_clustered, sink_clustered, sink_partitioned

TRICKY = [
    ("A1", ' Outer spaces ', "a, b", 1.5),
    ("A2", 'Quote "inside"', "", None),
    ("A3", "Accents: Zoë Ñandú", None, -0.25),
    ("A4", "", "x\ty", 0.0),
]
SCHEMA = "artist_id string, name string, location string, latitude double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_partitioned_read_prunes_folders(spark, scratch):
    df = spark.createDataFrame([(2018, 12, 1), (2019, 1, 2), (2019, 2, 3)], "year int, month int, v int")
    path = os.path.join(scratch, "fact")
    sink_partitioned(df, path, ["year", "month"], within=["v"], num_partitions=2)
    read = spark.read.parquet(path).where((F.col("year") == 2019) & (F.col("month") == 1))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    assert [r["v"] for r in read.collect()] == [2]
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=2018", "year=2019"]


def test_clustered_lookup_reads_one_bucket(spark, scratch):
    ensure_namespace(spark, "test_clustered", os.path.join(scratch, "ns"))
    df = spark.range(200).select((F.col("id") % 20).alias("session_id"), F.col("id").alias("item"))
    sink_clustered(df, "test_clustered.t", ["session_id"], ["session_id", "item"], buckets=4)
    read = read_clustered(spark, "test_clustered.t").where(F.col("session_id") == 3)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 4" in plan
    assert sorted(r["item"] for r in read.collect()) == list(range(3, 200, 20))


def test_count_files_and_templated_slice(spark, scratch):
    from tunestar.sources.files import count_files, render_template, scan_templated_prefix

    for day in ("2019-01-04", "2019-01-05"):
        _write(os.path.join(scratch, f"log_data/2019/01/{day}-events.json"), json.dumps({"ts": 1, "page": day}) + "\n")
    _write(os.path.join(scratch, "log_data/2019/01/empty.json"), "")
    _write(os.path.join(scratch, "log_data/notes.txt"), "x")
    assert count_files(spark, scratch, "*.json").first()["file_count"] == 2
    template = "log_data/{yyyy}/{mm}/{yyyy-mm-dd}-events"
    assert render_template(template, "2019-01-05") == "log_data/2019/01/2019-01-05-events"
    df = scan_templated_prefix(spark, scratch, template, "2019-01-05", lambda glob: spark.read.schema(LOG_SCHEMA).json(glob))
    assert [r["page"] for r in df.collect()] == ["2019-01-05"]


def test_partitioned_overwrite_replaces_every_folder(spark, scratch):
    path = os.path.join(scratch, "fact")
    sink_partitioned(spark.createDataFrame([(2018, 1)], "year int, v int"), path, ["year"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sink_partitioned(spark.createDataFrame([(2019, 2)], "year int, v int"), path, ["year"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert [tuple(r) for r in spark.read.parquet(path).select("year", "v").collect()] == [(2019, 2)]
