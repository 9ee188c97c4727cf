"""The cleaning job and the yearly trend as Structured Streaming queries.

Screening and cleaning decide each row from that row alone, so the batch
plan runs unchanged on a stream: no state, no watermark, and arrival order
or lateness cannot change a result.

* Clean reviews: one query writes every row, tagged ``clean`` or
  ``rejected``, to a Parquet file sink partitioned by outcome. The sink's
  commit log makes the output exactly-once across stops and restarts.
* Yearly counts: a streaming aggregation with the counts in the state store
  (one row per year and type, so the state stays small); each micro-batch
  emits its updated rows, written idempotently per batch, and the current
  result is the latest emitted row of each key. Every hundredth batch writes
  the counts of all keys, so a reader never needs older updates than that.
  There is no watermark, so a late row of any year is still counted.
* Export files: files are de-duplicated by ``file_id`` in the state store,
  so a file offered again after a restart is not read twice; each
  micro-batch parses and cleans its files and writes its rows and a log of
  the files it read, both overwritten per batch id, so a replayed batch
  replaces its own output.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo import config
from recenzo.operators.fields import select_analysis_columns, working_order
from recenzo.plans.cleaning import (
    OUTCOME_COLUMN,
    CleaningRun,
    analysis_view,
    clean_review_rows,
    funnel_of_written,
    log_funnel,
    screened_rows,
)
from recenzo.plans.trends import TYPE, yearly_counts
from recenzo.sources.catalog import apply_missing_tokens, read_table
from recenzo.sources.export_csv import export_records, split_exports
from recenzo.sources.storage import new_output_dir
from recenzo.streaming.sources import stream_table

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"
#: Micro-batches from one full set of yearly counts to the next.
FULL_COUNTS_EVERY = 100
#: Parquet files of export bodies that one micro-batch parses; the rest wait for the next one.
EXPORT_FILES_PER_BATCH = 64


def _join(base: str, leaf: str) -> str:
    return f"{base.rstrip('/')}/{leaf}"


def _overwrite_batch(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to their own folder; a replay replaces them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(_join(folder, f"{BATCH_COLUMN}={batch_id}"))


def _run_until_done(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- clean reviews -----------------------------------------------------------


def start_clean_stream(catalog_stream: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start the cleaning query on a stream of raw catalogue rows.

    ``output_dir`` holds the sink (``rows``) and the checkpoint; starting
    again with the same folder resumes where the last run stopped.
    """
    working = select_analysis_columns(apply_missing_tokens(catalog_stream))
    tagged = screened_rows(working)
    return (
        tagged.writeStream.format("parquet")
        .option("checkpointLocation", _join(output_dir, "checkpoint"))
        .partitionBy(OUTCOME_COLUMN)
        .trigger(**(trigger or {"availableNow": True}))
        .start(_join(output_dir, "rows"))
    )


def clean_stream_run(spark: SparkSession, output_dir: str, working_order: list[str]) -> CleaningRun:
    """The outputs written so far by a cleaning stream (committed files only)."""
    path = _join(output_dir, "rows")
    funnel = funnel_of_written(spark.read.parquet(path))
    log_funnel(funnel)
    return CleaningRun(spark, path, working_order, funnel)


def run_clean_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> CleaningRun:
    """Stream ``catalog_records`` of ``data_dir`` through the cleaning job until all has arrived."""
    output_dir = output_dir or new_output_dir(spark, "stream-clean")
    source = stream_table(spark, data_dir, "catalog_records", max_files_per_trigger)
    _run_until_done(start_clean_stream(source, output_dir))
    order = working_order(read_table(spark, data_dir, "catalog_records").columns)
    return clean_stream_run(spark, output_dir, order)


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written by the cleaning stream over ``catalog_records``."""
    return run_clean_stream(spark, data_dir).clean()


# --- yearly counts -----------------------------------------------------------


def yearly_count_stream(catalog_stream: DataFrame) -> DataFrame:
    """Running ``(gads, recenzijas_tips, skaits)`` over a stream of raw catalogue rows."""
    working = select_analysis_columns(apply_missing_tokens(catalog_stream))
    clean = analysis_view(clean_review_rows(working, ["gads_008", TYPE]))
    return yearly_counts(clean).select("gads", TYPE, "skaits")


def start_yearly_count_stream(catalog_stream: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start the yearly count query; each micro-batch writes the counts it changed."""
    updates = _join(output_dir, "updates")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FULL_COUNTS_EVERY == 0:
            earlier = _latest_counts(batch.sparkSession, updates, batch_id)
            batch = batch.unionByName(earlier.join(batch, _same_key(earlier, batch), "left_anti"))
        _overwrite_batch(batch, updates, batch_id)

    return (
        yearly_count_stream(catalog_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", _join(output_dir, "checkpoint"))
        .foreachBatch(write_updates)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return left["gads"].eqNullSafe(right["gads"]) & left[TYPE].eqNullSafe(right[TYPE])


def _latest_counts(spark: SparkSession, updates: str, before: int | None = None) -> DataFrame:
    """The latest count of every key, of all batches or those before one, read from the last full set on."""
    written = spark.read.parquet(updates)
    if before is None:
        before = (written.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1
    full = (before - 1) // FULL_COUNTS_EVERY * FULL_COUNTS_EVERY
    recent = written.filter(F.col(BATCH_COLUMN).between(full, before - 1))
    return recent.groupBy("gads", TYPE).agg(F.max_by("skaits", BATCH_COLUMN).alias("skaits"))


def current_yearly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest count of every (year, type) emitted so far."""
    return _latest_counts(spark, _join(output_dir, "updates"))


def stream_yearly_review_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Yearly counts of the charted types kept by a stream over ``catalog_records``."""
    output_dir = output_dir or new_output_dir(spark, "stream-yearly")
    source = stream_table(spark, data_dir, "catalog_records", max_files_per_trigger)
    _run_until_done(start_yearly_count_stream(source, output_dir))
    return current_yearly_counts(spark, output_dir)


# --- export files ------------------------------------------------------------


def start_export_stream(files_stream: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start ingesting a stream of export files; each ``file_id`` is read once."""
    rows_dir = _join(output_dir, "rows")
    files_dir = _join(output_dir, "files")

    def ingest(files: DataFrame, batch_id: int) -> None:
        # Each file is split into records once; both outputs read the split.
        split = split_exports(files, keep=("file_id", "batch_id", "exported_at")).persist()
        try:
            catalog = export_records(split, config.CATALOG_COLUMNS).select(*config.CATALOG_COLUMNS)
            tagged = screened_rows(select_analysis_columns(catalog))
            _overwrite_batch(tagged, rows_dir, batch_id, OUTCOME_COLUMN)
            arrived = split.select(
                "file_id",
                F.col("batch_id").alias("export_batch_id"),
                "exported_at",
                F.size("records").cast("long").alias("records"),
            )
            _overwrite_batch(arrived, files_dir, batch_id)
        finally:
            split.unpersist()

    unique_files = files_stream.dropDuplicates(["file_id"])
    return (
        unique_files.writeStream.option("checkpointLocation", _join(output_dir, "checkpoint"))
        .foreachBatch(ingest)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


class ExportStreamRun(CleaningRun):
    """Outputs of the export stream: clean rows, rejects and the files read."""

    def __init__(self, spark: SparkSession, output_dir: str, working_order: list[str], funnel: dict):
        super().__init__(spark, _join(output_dir, "rows"), working_order, funnel)
        self.output_dir = output_dir

    def files(self) -> DataFrame:
        return self.spark.read.parquet(_join(self.output_dir, "files")).drop(BATCH_COLUMN)

    def reconciliation(self, batches: DataFrame) -> DataFrame:
        """Per export batch: files announced against files read so far."""
        arrived = self.files().groupBy(F.col("export_batch_id").alias("batch_id")).agg(
            F.count(F.lit(1)).alias("arrived"),
            F.sum("records").alias("records"),
            F.max("exported_at").alias("last_file_at"),
        )
        n = F.coalesce(F.col("arrived"), F.lit(0)).cast("long")
        return batches.join(arrived, "batch_id", "left").select(
            "batch_id",
            F.col("file_count").cast("long").alias("announced"),
            n.alias("arrived"),
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            "last_file_at",
            (n == F.col("file_count")).alias("complete"),
        )


def export_stream_run(spark: SparkSession, output_dir: str) -> ExportStreamRun:
    table = spark.read.parquet(_join(output_dir, "rows"))
    order = working_order(config.CATALOG_COLUMNS)
    funnel = funnel_of_written(table)
    log_funnel(funnel)
    return ExportStreamRun(spark, output_dir, order, funnel)


def run_export_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = EXPORT_FILES_PER_BATCH,
) -> ExportStreamRun:
    """Ingest ``export_files`` of ``data_dir`` as a stream, then write a list of all incomplete batches beside the outputs."""
    output_dir = output_dir or new_output_dir(spark, "stream-exports")
    source = stream_table(spark, data_dir, "export_files", max_files_per_trigger)
    _run_until_done(start_export_stream(source, output_dir))
    run = export_stream_run(spark, output_dir)
    incomplete = run.reconciliation(read_table(spark, data_dir, "export_batches")).filter(~F.coalesce("complete", F.lit(False)))
    report = _join(output_dir, f"incomplete-batches-{uuid.uuid4().hex[:12]}")
    incomplete.write.parquet(report)
    found = spark.read.schema(incomplete.schema).parquet(report).count()
    if found:
        log.warning("%s export batches have another number of files than announced; they are listed in %s", found, report)
    return run


def stream_csv_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written by the export-file stream over ``export_files``."""
    return run_export_stream(spark, data_dir).clean()
