"""Whether every catalogue record reached the outputs of the cleaning job exactly once.

A fingerprint of a table is its number of rows and the sum of their hashes: it does not depend
on the order of rows, and a lost or doubled row changes it. The cleaning job compares those of
its input and its output. Which records are affected is then found by counting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.operators.screening import filter_reason
from recenzo.sources.results_csv import READ_OPTIONS


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Aggregates over the ``columns`` of a table that equal tables share, whatever their order."""
    # Sums of 64-bit hashes fit 38 digits for any number of rows.
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string").alias("hashes")]


def misplaced_records(working: DataFrame, clean: DataFrame, rejects: DataFrame) -> DataFrame:
    """Record numbers that the tables of clean rows and rejects have another number of times than they should.

    ``working`` holds the working rows of the catalogue. Returns ``record_id``, ``folder``
    (``clean`` or ``rejects``), ``expected_rows`` and ``saved_rows``. A record in the wrong
    table gives two rows, and one that the catalogue lacks has no expected rows.
    """
    folder = F.when(filter_reason().isNull(), "clean").otherwise("rejects")
    rows = working.select("record_id", folder.alias("folder"), F.lit(1).alias("expected"), F.lit(0).alias("saved"))
    for name, table in (("clean", clean), ("rejects", rejects)):
        rows = rows.union(table.select("record_id", F.lit(name), F.lit(0), F.lit(1)))
    counts = rows.groupBy("record_id", "folder").agg(F.sum("expected").alias("expected_rows"), F.sum("saved").alias("saved_rows"))
    return counts.filter("expected_rows != saved_rows")


def verify_saved_folders(spark: SparkSession, working: DataFrame, clean_path: str, rejects_path: str) -> DataFrame:
    """:func:`misplaced_records` of two CSV folders that an earlier run saved; they are only read."""
    clean, rejects = (spark.read.options(**READ_OPTIONS).csv(path).select(F.col("record_id").cast("long")) for path in (clean_path, rejects_path))
    return misplaced_records(working, clean, rejects)
