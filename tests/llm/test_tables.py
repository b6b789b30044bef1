"""Rows picked by key through the bit table, against plain sets."""

from __future__ import annotations

import pytest

from gameform.llm import tables
from gameform.session import checkpoint


@pytest.mark.parametrize("marks", [1 << 26, 64])
def test_rows_without_dropped_keys(spark, monkeypatch, marks):
    """With 64 marks nearly every row shares one with a dropped key."""
    monkeypatch.setattr(tables, "MARKS", marks)
    rows = spark.range(1000).selectExpr("named_struct('a', id, 'b', -id) as row", "cast(id as string) as text", "id as bits")
    for dropped in (range(0), range(3, 1000, 7), range(1000)):
        keys = checkpoint(spark.createDataFrame([((i, -i),) for i in dropped], "row struct<a: long, b: long>"))
        got = tables.without(rows.drop("bits"), "row", keys)
        assert sorted(int(r.text) for r in got.collect()) == [i for i in range(1000) if i not in set(dropped)]
        found = tables.possible(rows.drop("bits"), "row", keys).where("marked").select("row.a").collect()
        assert {r.a for r in found} >= set(dropped)
