"""Rows picked by counting: the seeded sample and the value at a position."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from recenzo.operators.selection import most_frequent, sample_rows, value_at
from recenzo.plans.cleaning import load_clean
from recenzo.plans.trends import sample_reviews


def test_sample_is_seeded_and_from_clean_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = [tuple(r) for r in sample_reviews(spark, folder, seed=7).collect()]
    again = [tuple(r) for r in sample_reviews(spark, folder, seed=7).collect()]
    other = [tuple(r) for r in sample_reviews(spark, folder, seed=8).collect()]
    assert len(first) == 10 and sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    clean = load_clean(spark, folder)
    ids = {r["record_id"] for r in clean.select("record_id").collect()}
    assert all(row[0] in ids for row in first)


def test_sample_does_not_depend_on_partitioning(spark, data_root):
    clean = load_clean(spark, os.path.join(data_root, "odd"))
    a = sorted(tuple(r) for r in sample_rows(clean, 10, 3).select("record_id").collect())
    b = sorted(tuple(r) for r in sample_rows(clean.repartition(5), 10, 3).select("record_id").collect())
    assert a == b


def test_sample_of_a_small_table_takes_every_row(spark):
    # Made-up rows: fewer than the sample size.
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "record_id long, v string")
    assert sorted(r["record_id"] for r in sample_rows(df, 10, 1).collect()) == [1, 2, 3]


def test_draws_spread_over_all_rows(spark):
    # Made-up rows: 200 records and 40 seeds. With equal chances, 400 draws
    # reach about 174 distinct records; a biased key would reach far fewer.
    df = spark.createDataFrame([(i,) for i in range(200)], "record_id long")
    drawn = set()
    for seed in range(40):
        rows = sample_rows(df, 10, seed).collect()
        assert len({r["record_id"] for r in rows}) == 10
        drawn.update(r["record_id"] for r in rows)
    assert len(drawn) >= 150


def test_copies_of_a_record_are_drawn_in_proportion(spark):
    # Made-up rows: 100 single records and 50 copies of one more; 60 samples of ten hold about 200 of its copies.
    df = spark.createDataFrame([(i,) for i in range(100)] + [(1000,)] * 50, "record_id long").repartition(3).cache()
    copies = sum(r["record_id"] == 1000 for seed in range(60) for r in sample_rows(df, 10, seed).collect())
    assert 150 <= copies <= 250


@pytest.mark.parametrize("bins", [50, 4096])
def test_values_at_positions_equal_a_sorted_list(spark, bins):
    # Made-up numbers: a dense stretch, repeats, nulls and both ends of the range.
    draw = random.Random(bins)
    values = [None] * 3 + [-(2**63), 2**63 - 1, 0, 0] + [draw.randrange(50) for _ in range(60)] + [draw.randrange(-(10**18), 10**18) for _ in range(20)]
    table = spark.createDataFrame([(v,) for v in values], "record_id long").repartition(3).cache()
    ordered = sorted(values, key=lambda v: (v is not None, v or 0))
    for place in (0, 2, 3, 4, 30, 60, len(values) - 1):
        assert value_at(table, "record_id", place, bins) == (True, ordered[place])
    assert value_at(table, "record_id", len(values)) == (False, None)
    assert value_at(table.limit(0), "record_id", 0) == (False, None)


def test_few_bins_give_a_fair_sample_too(spark):
    # Made-up rows: with four bins most draws share one.
    df = spark.createDataFrame([(i % 50, "x" * (i % 7)) for i in range(350)], "record_id long, v string").cache()
    drawn = [r["record_id"] for seed in range(20) for r in sample_rows(df, 100, seed, bins=4).collect()]
    assert len(drawn) == 2000 and all(20 <= drawn.count(i) <= 60 for i in range(50))


@pytest.mark.parametrize("bins", [1, 7, 4096])
def test_commonest_values_equal_a_full_count(spark, bins):
    # Made-up values: a few common ones, many ties, nulls, and a field with fewer values than asked for.
    draw = random.Random(3)
    rows = [("title", f"t{int(draw.paretovariate(0.7)) % 900}") for _ in range(4000)] + [("title", None)] * 50
    rows += [("name", f"n{i % 300}") for i in range(600)] + [("kind", "a"), ("kind", "b"), ("kind", "b"), ("kind", ""), ("none", None)]
    want = []
    for field in {f for f, _ in rows}:
        counts = Counter(v for f, v in rows if f == field and v is not None)
        want += [(field, v, n, i) for i, (v, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:20], 1)]
    df = spark.createDataFrame(rows, "field string, value string").repartition(3)
    assert sorted(map(tuple, most_frequent(df, 20, bins).collect())) == sorted(want)
    assert most_frequent(df.limit(0), 20, bins).count() == 0


def test_rare_values_are_not_shuffled(spark):
    # Made-up values: 30 common ones among 20,000 that occur once.
    common = spark.range(3000).selectExpr("'title' AS field", "concat('common ', id % 30) AS value")
    rare = spark.range(20_000).selectExpr("'title' AS field", "concat('rare ', id) AS value")
    found = most_frequent(common.union(rare), 20)
    assert found.count() == 20 and found.agg({"n": "min"}).first()[0] == 100
    bins = re.search(r"IN \((.*?)\)|INSET (.*?)\)", found._jdf.queryExecution().optimizedPlan().toString())
    assert bins and len(bins[0].split(",")) <= 30
