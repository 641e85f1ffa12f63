"""Dense numbering against a brute-force row_number, with NULLs, ties and several layouts."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunestar.operators.numbering import dense_row_numbers, file_row_ordinal


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        a = rnd.choice([None, 1, 2, 3, 5, 8])
        b = rnd.choice([None, "x", "y", "z"])
        out.append((i, a, b, rnd.choice(["f1", "f2", None])))
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_numbers_follow_the_order(spark, parts):
    df = spark.createDataFrame(_rows(500), "id int, a int, b string, f string")
    got = dense_row_numbers(df, ["a", "b", "id"], num_partitions=parts).collect()
    want = df.withColumn(
        "row_id", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), "id"))
    ).collect()
    assert sorted((r["id"], r["row_id"]) for r in got) == sorted((r["id"], r["row_id"]) for r in want)


def test_ties_take_consecutive_numbers(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(0,)] * 3 + [(None,)] * 2, "a int")
    got = dense_row_numbers(df, ["a"], start=0, num_partitions=4).collect()
    by_value = {}
    for r in got:
        by_value.setdefault(r["a"], []).append(r["row_id"])
    assert sorted(by_value[None]) == [0, 1]
    assert sorted(by_value[0]) == [2, 3, 4]
    assert sorted(by_value[1]) == [5, 6, 7, 8, 9]


def test_numbering_within_groups_spans_partitions(spark):
    # One group holds most rows, as a very large source file would.
    rows = [("big", i) for i in range(300)] + [("small", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "f string, pos int")
    got = file_row_ordinal(df, "f", ["pos"]).collect()
    for r in got:
        assert r["row_ordinal"] == r["pos"]
