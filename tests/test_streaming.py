"""Streaming jobs: final sinks equal the batch jobs, across stops and restarts.

Each test splits a table into several Parquet files in a folder it makes,
streams part of them, restarts from the same checkpoint with more files
(and, for exports, a file offered a second time), and compares the sinks
with the batch results over the whole table. Every restart repeats a
micro-batch that was written but not committed.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recenzo.plans.cleaning import load_clean, load_rejects
from recenzo.plans.trends import yearly_review_counts
from recenzo.sources.catalog import read_table
from recenzo.streaming import jobs
from recenzo.streaming.sources import stream_parquet

from helpers import spark_tuples


def split_into_files(table: pa.Table, folder: str, parts: int) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def forget_last_commit(out: str) -> None:
    """Leave a stream's last micro-batch written but not committed, as a stop between the two does."""
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture(scope="module")
def catalog(data_root):
    return pq.read_table(os.path.join(data_root, "odd", "catalog_records.parquet"))


def test_clean_stream_survives_restart(spark, catalog, data_root, tmp_path):
    staging = str(tmp_path / "staging")
    source = str(tmp_path / "source")
    os.makedirs(source)
    paths = split_into_files(catalog, staging, 5)
    out = str(tmp_path / "out")
    # First run sees two files, the restart sees all five, a third run nothing new.
    for upto in (2, 5, 5):
        for p in paths[:upto]:
            target = os.path.join(source, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        stream = stream_parquet(spark, source, max_files_per_trigger=1)
        jobs._run_until_done(jobs.start_clean_stream(stream, out))
        forget_last_commit(out)
    order = load_clean(spark, os.path.join(data_root, "odd")).columns
    run = jobs.clean_stream_run(spark, out, order[: order.index("visas_personas")])
    folder = os.path.join(data_root, "odd")
    assert spark_tuples(run.clean()) == spark_tuples(load_clean(spark, folder))
    assert spark_tuples(run.rejects()) == spark_tuples(load_rejects(spark, folder))


def test_yearly_stream_survives_restart(spark, catalog, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FULL_COUNTS_EVERY", 3)
    staging = str(tmp_path / "staging")
    source = str(tmp_path / "source")
    os.makedirs(source)
    paths = split_into_files(catalog, staging, 4)
    out = str(tmp_path / "out")
    for upto in (1, 4, 4):
        for p in paths[:upto]:
            target = os.path.join(source, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        stream = stream_parquet(spark, source, max_files_per_trigger=1)
        jobs._run_until_done(jobs.start_yearly_count_stream(stream, out))
        forget_last_commit(out)
    got = jobs.current_yearly_counts(spark, out).select("gads", "skaits", "recenzijas_tips")
    want = yearly_review_counts(spark, os.path.join(data_root, "odd"))
    assert spark_tuples(got) == spark_tuples(want)
