"""Rows at the edges: no group, no key, fine fractions, marker-like text, and tables merged before a reset."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions.text import digits_only, parse_number
from tunestar.operators.numbering import dense_row_numbers
from tunestar.plans import matching
from tunestar.sinks import tables


def test_only_whole_numbers_parse_as_integers(spark):
    cases = {
        "12": 12, "12.0": 12, "1e3": 1000, "1.5409e+12": 1540900000000, "100e-2": 1, "-7.0": -7, "+5": 5, "0.0": 0,
        "12.00000000001": None, "9e-12": None, "12.5": None, "15\n": None, "nan": None, "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None, "1e40": None, "0e5": 0,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_number("t", "bigint").alias("n"))
    assert dict(rows.collect()) == cases
    assert not spark.range(1).select(digits_only(F.lit("15\n"))).first()[0]


def test_rows_without_a_group_are_numbered_too(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("b", 4), ("a", 5)], "g string, n int")
    found = {(r.g, r.n): r.id for r in dense_row_numbers(rows, ["n"], name="id", start=0, group_by=["g"]).collect()}
    assert found == {("a", 1): 0, ("a", 5): 1, (None, 2): 0, (None, 3): 1, ("b", 4): 0}


def test_an_unknown_title_finds_no_song(spark, data_dir):
    assert matching.find_song_ids(spark, f"{data_dir}/sf0.001", title="no such title").count() == 0
