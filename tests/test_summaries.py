"""Counts kept file by file equal those of a full run, and known files are not read again."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from recenzo.operators.fields import select_analysis_columns
from recenzo.operators.screening import filter_funnel
from recenzo.plans.cleaning import analysis_view, clean_review_rows
from recenzo.plans.summaries import screening_totals, summarize_new_files, summarized_counts, type_totals, yearly_totals
from recenzo.plans.trends import review_type_counts, yearly_counts
from recenzo.sources.catalog import catalog_view, read_table


@pytest.fixture
def table(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "catalog_records")


def _assert_totals_equal_a_full_run(spark, catalog, summary):
    working = select_analysis_columns(catalog_view(spark.read.parquet(catalog)))
    clean = analysis_view(clean_review_rows(working))
    counts = summarized_counts(spark, catalog, summary)
    for got, want in ((type_totals(counts), review_type_counts(clean)), (yearly_totals(counts), yearly_counts(clean)), (screening_totals(counts), filter_funnel(working))):
        assert got.dtypes == want.dtypes and Counter(got.collect()) == Counter(want.collect())


def _blank_data(file: Path) -> None:
    """Overwrite a Parquet file's data, but not its size, time and footer, so that reading it again would fail."""
    kept, content = file.stat(), file.read_bytes()
    data = len(content) - int.from_bytes(content[-8:-4], "little") - 8
    blank = data // 512 * 512  # checksums are kept for every 512 bytes, and those of the footer stay right
    assert blank
    file.write_bytes(bytes(blank) + content[blank:])
    os.utime(file, ns=(kept.st_atime_ns, kept.st_mtime_ns))


def test_only_new_files_are_read(spark, table, tmp_path):
    catalog, summary = str(tmp_path / "catalogue with spaces [1]"), str(tmp_path / "summary")
    Path(catalog).mkdir()
    catalog_glob = catalog.replace("[", "\\[").replace("]", "\\]")
    table.filter("record_id % 3 != 0").repartition(4, "record_id").write.mode("append").parquet(catalog)
    first = list(Path(catalog).glob("*.parquet"))
    assert summarize_new_files(spark, catalog_glob, summary) == len(first) == 4
    _assert_totals_equal_a_full_run(spark, catalog_glob, summary)
    assert summarize_new_files(spark, catalog_glob, summary) == 0

    whole = {f: f.read_bytes() for f in first}
    times = {f: f.stat().st_mtime_ns for f in first}
    for file in first:
        _blank_data(file)
    table.filter("record_id % 3 = 0").repartition(2, "record_id").write.mode("append").parquet(catalog)
    assert summarize_new_files(spark, catalog_glob, summary) == 2
    for file, content in whole.items():
        file.write_bytes(content)
        os.utime(file, ns=(times[file], times[file]))
    _assert_totals_equal_a_full_run(spark, catalog_glob, summary)


def test_replaced_and_vanished_files(spark, table, tmp_path):
    catalog, summary = str(tmp_path / "catalogue"), str(tmp_path / "summary")
    table.repartition(3, "record_id").write.parquet(catalog)
    assert summarize_new_files(spark, catalog, summary) == 3
    table.filter("record_id % 2 = 0").repartition(2, "record_id").write.mode("overwrite").parquet(catalog)
    assert summarize_new_files(spark, catalog, summary) == 2
    _assert_totals_equal_a_full_run(spark, catalog, summary)


def test_a_file_counted_by_two_runs_is_added_once(spark, table, tmp_path):
    catalog, summary = str(tmp_path / "catalogue"), str(tmp_path / "summary")
    table.coalesce(1).write.parquet(catalog)
    summarize_new_files(spark, catalog, summary)
    summarize_new_files(spark, catalog, str(tmp_path / "other"))
    spark.read.parquet(str(tmp_path / "other")).write.mode("append").parquet(summary)
    _assert_totals_equal_a_full_run(spark, catalog, summary)


def test_empty_catalogue(spark, table, tmp_path):
    catalog, summary = str(tmp_path / "catalogue"), str(tmp_path / "summary")
    table.limit(0).write.parquet(catalog)
    summarize_new_files(spark, catalog, summary)
    _assert_totals_equal_a_full_run(spark, catalog, summary)
