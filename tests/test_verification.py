"""Lost, doubled and misplaced rows are reported by the cleaning job and by the check of saved folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recenzo.plans import cleaning
from recenzo.plans.verification import misplaced_records
from recenzo.sources.catalog import read_catalog

from helpers import spark_tuples


@pytest.mark.parametrize("fault", ["none", "lost", "doubled", "swapped"])
def test_the_job_reports_lost_and_doubled_rows(spark, data_root, monkeypatch, fault):
    plain = cleaning.screened_rows

    def faulty(working):
        rows = plain(working)
        one = rows.filter(F.col("record_id") == rows.agg(F.min("record_id")).first()[0])
        other = rows.filter(F.col("record_id") == rows.agg(F.max("record_id")).first()[0])
        if fault == "doubled":
            return rows.union(one)
        return {"none": rows, "lost": rows.exceptAll(one), "swapped": rows.exceptAll(one).union(other)}[fault]

    monkeypatch.setattr(cleaning, "screened_rows", faulty)
    run = cleaning.run_cleaning_job(spark, read_catalog(spark, os.path.join(data_root, "odd")))
    assert run.complete == (fault == "none")


def test_misplaced_records_are_named(spark):
    # Made-up rows: reviews 1 to 5 and rejects 6 to 8; 3 is there twice.
    schema = "record_id long, autors_100_4 string, prieksmets_zanrs_655_a string, prieksmets_zanrs_655_x string"
    working = spark.createDataFrame([(i, "aut" if i < 6 else "edt", "Recenzijas", None) for i in (1, 2, 3, 3, 4, 5, 6, 7, 8)], schema)
    clean, rejects = (spark.createDataFrame([(i,) for i in ids], "record_id long") for ids in ((1, 2, 2, 3, 3, 7), (5, 6, 8, 9)))
    found = misplaced_records(working, clean, rejects)
    assert spark_tuples(found, ["record_id", "folder", "expected_rows", "saved_rows"]) == sorted([
        (2, "clean", 1, 2), (4, "clean", 1, 0), (5, "clean", 1, 0), (5, "rejects", 0, 1), (7, "clean", 0, 1), (7, "rejects", 1, 0), (9, "rejects", 0, 1)])
