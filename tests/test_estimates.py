"""Estimating jobs stay inside their error bounds against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recenzo.plans import people
from recenzo.plans.cleaning import analysis_view, load_clean


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_heavy_periodicals_within_bounds(spark, folder):
    view = analysis_view(load_clean(spark, folder))
    exact = {
        r["p"]: r["n"]
        for r in view.filter(F.col(people.PERIODICAL).isNotNull())
        .groupBy(F.col(people.PERIODICAL).alias("p"))
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    total = sum(exact.values())
    got = {r["periodical"]: r["reviews"] for r in people.approx_review_counts_by_periodical(spark, folder).collect()}
    margin = 0.005 * total
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
    for name, estimate in got.items():
        assert exact[name] >= 0.005 * total
        assert exact[name] - margin <= estimate <= exact[name] + margin


def test_one_hot_periodical_among_many(spark):
    # Made-up names: one has a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"v{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, f"{people.PERIODICAL} string").repartition(7)
    assert [tuple(r) for r in people.heavy_periodicals(df).collect()] == [("hot", 3000)]


def test_distinct_reviewers_of_many_years(spark):
    # Made-up reviewers: 100 years of 5,000 each.
    df = spark.range(500_000).selectExpr("CAST(id % 100 AS INT) AS gads", "CAST(id AS STRING) AS autors_100_a")
    assert all(abs(r["reviewers"] - 5000) <= 250 for r in people.approx_reviewers_per_year(df).collect())


def test_distinct_reviewers_within_five_percent(spark, folder):
    view = analysis_view(load_clean(spark, folder))
    exact = {
        r["gads"]: r["n"]
        for r in view.filter(F.col("autors_100_a").isNotNull() & F.col("gads").isNotNull())
        .groupBy("gads")
        .agg(F.count_distinct("autors_100_a").alias("n"))
        .collect()
    }
    got = {r["gads"]: r["reviewers"] for r in people.approx_distinct_reviewers_by_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n
