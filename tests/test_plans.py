"""Physical plans: the cleaning job is narrow and JVM-only on a split table."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow.parquet as pq

from recenzo.operators.fields import select_analysis_columns
from recenzo.plans.cleaning import screened_rows
from recenzo.sources.catalog import read_catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_plan_has_no_shuffle_and_no_python(spark, data_root, tmp_path):
    # A table already split into more files than there are cores: nothing is
    # dealt out again, so the whole job is one narrow stage.
    table = pq.read_table(os.path.join(data_root, "odd", "catalog_records.parquet"))
    folder = tmp_path / "split"
    target = folder / "catalog_records.parquet"
    target.mkdir(parents=True)
    parts = spark.sparkContext.defaultParallelism + 2
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(target / f"part-{i:03d}.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        plan = plan_text(screened_rows(select_analysis_columns(read_catalog(spark, str(folder)))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_is_narrow_whatever_the_table_size(spark, data_root):
    plan = plan_text(select_analysis_columns(read_catalog(spark, os.path.join(data_root, "sf0.001"))))
    assert "Exchange" not in plan
