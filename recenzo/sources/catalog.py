"""Loading catalogue tables stored as Parquet.

Paths are always arguments: a folder holding one ``<table>.parquet`` per
table (a file or a folder of part files).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recenzo.functions.text import null_tokens


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def apply_missing_tokens(df: DataFrame) -> DataFrame:
    """Turn whole-cell missing-value markers into null in every string column.

    This is how an export reader sees the cells; non-string columns are left
    as they are. Column pruning still applies: only columns a later step uses
    are read.
    """
    return df.select(
        *[
            null_tokens(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_catalog(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw catalogue records with missing-value markers as null (all columns, or ``columns``)."""
    return catalog_view(read_table(spark, data_dir, "catalog_records"), columns)


def catalog_view(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A scanned catalogue table (or ``columns`` of it), markers as null."""
    if columns is not None:
        table = table.select(*columns)
    return apply_missing_tokens(table)
