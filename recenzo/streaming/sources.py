"""Streaming sources over catalogue tables stored as Parquet.

A table is a folder of Parquet files (new files arrive as new micro-batches)
or a single Parquet file inside a data folder. The schema is taken once from
the table's metadata, as file streams require.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recenzo.sources.catalog import table_path


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file in a folder)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        # A file stream watches a folder; keep only this file of it.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one table of a data folder, each micro-batch in the splits of its files."""
    return stream_parquet(spark, table_path(data_dir, name), max_files_per_trigger)
