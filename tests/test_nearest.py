"""The nearest earlier value against a plain search, within and across the spans that tasks sort."""

import random

from pyspark.sql import functions as F

from tunestar.operators.nearest import nearest_earlier


def test_nearest_earlier_value_equals_a_plain_search(spark):
    draw = random.Random(5)
    rows = sorted({(draw.choice("aaab"), draw.randrange(-300, 300)) for _ in range(250)})
    rows = [(i, k, t, t if draw.random() < 0.3 else None) for i, (k, t) in enumerate(rows)]
    rows += [(1000 + i, k, t, None) for i, k, t, _ in rows[::7]]
    frame = spark.createDataFrame(rows, "id int, k string, t long, v long")
    for span in (10, 10_000):
        for same in (False, True):
            found = nearest_earlier(frame, ["k"], "t", F.col("v"), "near", span, same_time=same).collect()
            assert len(found) == len(rows)
            for r in found:
                before = [v for _, k, t, v in rows if k == r.k and v is not None and (t < r.t or same and t == r.t)]
                assert r.near == max(before, default=None), r
