"""Samples of exact size that do not depend on the order or division of the rows."""

from __future__ import annotations

from tickpanel.operators.sampling import sample_per_group


def test_samples_are_exact_repeatable_and_apart(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 2990, 'large', 'small') as g")
    drawn = lambda df, seed=1: {r.id for r in sample_per_group(df, "g", ["id"], 100, seed).collect()}
    first = drawn(rows)
    assert len(first) == 110 and set(range(2990, 3000)) <= first
    assert drawn(rows.repartition(7).orderBy("g")) == first == drawn(rows.filter("g = 'large'")) | set(range(2990, 3000))
    assert len(drawn(rows, 2) & first) < 40
    low = sum(i < 1495 for i in first - set(range(2990, 3000)))
    assert 25 < low < 75
