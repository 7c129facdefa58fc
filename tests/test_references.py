"""Repair of broken opportunity references. The ids are made up for the test."""

from __future__ import annotations

import pytest

from gtmflow.operators.references import full_id, repaired_references, with_repaired_references


@pytest.mark.parametrize("text,expected", [
    ("aBcDeaaaaaAAAAA", "aBcDeaaaaaAAAAAKA5"), ("000000000000000", "000000000000000AAA"), ("0012w00002AbCdE", "0012w00002AbCdEAAV"),
    ("0012w00002AbCd", "0012w00002AbCd"), ("0012w00002AbCdE\n", "0012w00002AbCdE\n"), ("0012w00002AbCdÉ", "0012w00002AbCdÉ"), ("", ""), (None, None),
])
def test_full_id(spark, text, expected):
    assert spark.createDataFrame([(text,)], "id string").select(full_id("id")).first()[0] == expected


def test_each_reference_finds_its_own_opportunity(spark):
    ids = ["aBcDeaaaaaAAAAAKA5", "aBcdeaaaaaAAAAACA5", "aBcDeaaaaaAAAAa", "plain"]  # they differ in case only
    deals = spark.createDataFrame([(i,) for i in [*ids, ids[0]]], "opportunity_id string")
    rows = [("l1", "aBcDeaaaaaAAAAA", 1), ("l2", "aBcdeaaaaaAAAAA", 2), ("l3", "aBcDeaaaaaAAAAaKAP", 3), ("l4", "abcdeaaaaaAAAAA", 4), ("l5", ids[0], 5), ("l6", None, 6), ("l1", "aBcDeaaaaaAAAAA", 7)]
    leads = spark.createDataFrame(rows, "lead_id string, converted_opportunity_id string, other int")
    repairs = repaired_references(leads, deals)
    assert {tuple(r) for r in repairs.collect()} == {
        ("l1", rows[0][1], ids[0]), ("l2", rows[1][1], ids[1]), ("l3", rows[2][1], ids[2]), ("l4", rows[3][1], None)}
    fixed = {1: ids[0], 2: ids[1], 3: ids[2], 7: ids[0]}
    assert sorted(tuple(r) for r in with_repaired_references(leads, repairs).collect()) == sorted((a, fixed.get(n, b), n) for a, b, n in rows if n != 6) + [("l6", None, 6)]
