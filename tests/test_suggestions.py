"""Suggested review types, on made-up records and on the catalogue."""

from __future__ import annotations

import os
import random

from recenzo.plans.suggestions import suggest_review_types, suggest_types

SCHEMA = "record_id long, topic string, material string, label string"


def test_topics_that_decide_the_type(spark):
    # Made-up topics, each with one type; materials are drawn at random.
    draw = random.Random(3)
    rows = [(i, f"topic {i % 12}", draw.choice(["+-", "-+", "--"]), None if i % 7 == 0 else f"type {i % 12 % 5}") for i in range(1200)]
    rows += [(5000, None, "+-", None), (5001, "unheard", "??", None)]
    found = {r["record_id"]: r for r in suggest_types(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[3] is None}
    assert all(r["suggestion"] == f"type {i % 12 % 5}" and r["confidence"] == 1.0 for i, r in found.items() if i < 5000)
    assert found[5001]["suggestion"].startswith("type") and 0 < found[5001]["confidence"] < 1


def test_nothing_to_learn_from(spark):
    found = suggest_types(spark.createDataFrame([(1, "a", "+", None)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, None, None)]


def test_records_without_genre(spark, data_root):
    from recenzo.plans.cleaning import load_working

    folder = os.path.join(data_root, "sf0.01")
    want = load_working(spark, folder).filter("autors_100_4 IN ('aut', 'rev') AND prieksmets_zanrs_655_a IS NULL AND prieksmets_zanrs_655_x IS NULL")
    found = suggest_review_types(spark, folder).collect()
    assert sorted(r["record_id"] for r in found) == sorted(r["record_id"] for r in want.select("record_id").distinct().collect())
    assert all(r["suggestion"] and 0 < r["confidence"] <= 1 for r in found)
