"""Column expressions: epoch conversion, calendar parts, hash keys, strict number parsing."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tunestar.functions import (
    epoch_ms_to_second,
    parse_number,
    path_date,
    previous_day,
)


def test_negative_epoch_floors_to_the_earlier_second(spark):
    row = spark.range(1).select(epoch_ms_to_second(F.lit(-1)).alias("s")).first()
    assert row["s"] == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_parse_number_is_strict(spark):
    texts = [" 12 ", "1.5409e+12", "nan", "2O4.1", "", "-3.5", "+4", "1e3", "12.0", "12.5", ".5", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", parse_number("v", "double").alias("d"), parse_number("v", "bigint").alias("b")).collect()
    got = {r["v"]: (r["d"], r["b"]) for r in rows}
    assert got[" 12 "] == (12.0, 12)
    assert got["1.5409e+12"] == (1.5409e12, 1540900000000)
    assert got["nan"] == (None, None)
    assert got["2O4.1"] == (None, None)
    assert got[""] == (None, None)
    assert got["-3.5"] == (-3.5, None)
    assert got["+4"] == (4.0, 4)
    assert got["1e3"] == (1000.0, 1000)
    assert got["12.0"] == (12.0, 12)
    assert got["12.5"] == (12.5, None)
    assert got[".5"] == (None, None)
    assert got["inf"] == (None, None)
    assert got[None] == (None, None)


def test_path_date_and_previous_day(spark):
    df = spark.createDataFrame(
        [("log_data/2018/12/2018-12-17-events-0003.json",), ("event_data/2019-01-02-events-0000.csv",), ("x",)],
        "p string",
    )
    got = [r[0] for r in df.select(path_date("p")).collect()]
    assert got == [dt.date(2018, 12, 17), dt.date(2019, 1, 2), None]
    assert spark.range(1).select(previous_day(F.lit("2019-01-01"))).first()[0] == dt.date(2018, 12, 31)
