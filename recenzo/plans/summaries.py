"""Review counts that are kept up to date file by file.

Each file of a catalogue folder is read once and leaves one row of counts. Totals are added up
from these rows, so after a delivery only the new files are read. A file that was replaced counts
as new, and one that is gone no longer counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions.text import in_values
from recenzo.operators.fields import select_analysis_columns
from recenzo.plans.cleaning import analysis_view, screened_rows
from recenzo.sources.catalog import catalog_view

TYPE = "recenzijas_tips"
REASON = config.REASON_COLUMN
#: What tells one version of a file from another.
VERSION = ("file_path", "file_size", "file_modification_time")
_COUNTS = f"array<struct<{REASON}: string, gads: int, {TYPE}: string, skaits: bigint>>"
_SUMMARY = f"file_path string, file_size long, file_modification_time timestamp, counts {_COUNTS}"


def file_versions(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The files that a folder holds now; only their names, sizes and times are read."""
    return spark.read.format("binaryFile").load(catalog_path).select(*[f"_metadata.{c}" for c in VERSION])


def summarize_new_files(spark: SparkSession, catalog_path: str, summary_path: str) -> int:
    """Count the records of all Parquet files in ``catalog_path`` that ``summary_path`` has no counts of.

    Returns the number of new files. A file's counts are a single row, so a run that fails half-way
    leaves whole files only, and the next run reads the others. Files without rows leave no counts.
    """
    spark.createDataFrame([], _SUMMARY).write.mode("ignore").parquet(summary_path)
    known = spark.read.schema(_SUMMARY).parquet(summary_path).select(*VERSION)
    new = [r["file_path"] for r in file_versions(spark, catalog_path).join(known, [*VERSION], "left_anti").collect()]
    if new:
        # Spark drops the other files while planning the scan.
        table = spark.read.parquet(catalog_path).filter(F.col("_metadata.file_path").isin(new))
        raw = catalog_view(table.select("*", F.struct(*[f"_metadata.{c}" for c in VERSION]).alias("read_from")))
        records = analysis_view(screened_rows(select_analysis_columns(raw)))
        counts = records.groupBy("read_from", REASON, "gads", TYPE).agg(F.count(F.lit(1)).alias("skaits"))
        by_file = counts.groupBy("read_from").agg(F.collect_list(F.struct(REASON, "gads", TYPE, "skaits")).alias("counts"))
        by_file.select("read_from.*", "counts").write.mode("append").parquet(summary_path)
    return len(new)


def summarized_counts(spark: SparkSession, catalog_path: str, summary_path: str) -> DataFrame:
    """Records per reason of rejection (null: clean), year and review type, over the files that ``catalog_path`` holds now.

    Two runs at once may both count a new file; it is added once.
    """
    summaries = spark.read.schema(_SUMMARY).parquet(summary_path).dropDuplicates([*VERSION])
    current = summaries.join(file_versions(spark, catalog_path), [*VERSION], "left_semi")
    return current.select(F.inline("counts")).groupBy(REASON, "gads", TYPE).agg(F.sum("skaits").alias("skaits"))


def type_totals(counts: DataFrame) -> DataFrame:
    """Clean reviews per review type."""
    return counts.filter(F.col(REASON).isNull() & F.col(TYPE).isNotNull()).groupBy(TYPE).agg(F.sum("skaits").alias("skaits"))


def yearly_totals(counts: DataFrame, types: Sequence[str] = config.CHARTED_TYPES) -> DataFrame:
    """Clean reviews per year and charted type; null years left out."""
    return counts.filter(F.col(REASON).isNull() & in_values(TYPE, types) & F.col("gads").isNotNull()).select("gads", "skaits", TYPE)


def screening_totals(counts: DataFrame) -> DataFrame:
    """One row with the number of records at each stage of screening."""
    failed_role, rejected = F.coalesce(F.col(REASON) == config.REASON_ROLE, F.lit(False)), F.col(REASON).isNotNull()
    stages = {
        "input_rows": F.lit(True), "passed_role": ~failed_role, "failed_role": failed_role,
        "passed_genre": ~rejected, "failed_genre": rejected & ~failed_role, "rejected": rejected,
    }
    return counts.agg(*[F.coalesce(F.sum(F.when(here, F.col("skaits"))), F.lit(0)).alias(name) for name, here in stages.items()])
