"""First-wins, last-wins and column-wise merges into stored tables that may hold rows already."""

import pytest

from tunestar.plans.jobs import new_namespace
from tunestar.plans.merges import MergeRule, merge_batch
from tunestar.schemas import TableSpec

SPEC = TableSpec("people", "id bigint, name string, level string")
BATCHES = [
    [(1, "a", "x", 0), (1, "b", None, 1), (None, "n", "n", 2)],
    [(1, "c", None, 0), (2, "d", "y", 0), (2, None, "z", 1)],
]


@pytest.mark.parametrize("keep, rows, second", [
    (("name", "level"), {(1, "a", "x"), (2, "d", "y")}, {"new": 1, "unchanged": 1}),
    ((), {(1, "c", None), (2, None, "z")}, {"new": 1, "changed": 1}),
    (("name",), {(1, "a", None), (2, "d", "z")}, {"new": 1, "unchanged": 1}),
])
def test_each_rule_and_a_repeated_batch(spark, scratch, keep, rows, second):
    namespace, _ = new_namespace(spark, "merge_rules")
    table, rule = f"{namespace}.people", MergeRule(SPEC, "id", keep)
    batches = [spark.createDataFrame(batch, f"{SPEC.ddl}, place int") for batch in BATCHES]

    def merge(i, version):
        return merge_batch(spark, table, rule, batches[i], ["place"], f"{scratch}/{version}")

    assert merge(0, "a") == {"new": 1}
    assert merge(1, "b") == second
    assert {tuple(r) for r in spark.table(table).collect()} == rows
    assert merge(1, "c") == {"unchanged": 2}
    assert {tuple(r) for r in spark.table(table).collect()} == rows
    assert spark.table(table).columns == SPEC.columns
