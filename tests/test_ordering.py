"""Running totals and ranks over the whole table against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.ordering import ranked, running_totals


@pytest.mark.parametrize("size", [0, 1, 500])
def test_running_totals_and_ranks(spark, size):
    rng = random.Random(size)
    rows = [(i, rng.choice([None, 1, -2, 7]), "x") for i in range(size)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "i int, amount int, stretch string").repartition(5)
    found = running_totals(table, [F.desc("i")], {"total": F.col("amount"), "twice": F.col("amount") * 2})
    assert found.columns[-2:] == ["total", "twice"] and set(found.columns[:-2]) == set(table.columns)
    total, want = 0, {}
    for i, amount, _ in sorted(rows, reverse=True):
        total += amount or 0
        want[i] = (total, 2 * total, "x")
    assert {r.i: (r.total, r.twice, r.stretch) for r in found.collect()} == want
    assert {r.i: r.place for r in ranked(table, [F.asc("i")], "place").collect()} == {i: i + 1 for i in range(size)}
