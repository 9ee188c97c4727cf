"""A catalogue that changes: comparing two exports, and bringing saved results up to date.

Both jobs clean only the records that differ or were delivered. The others are compared cell by
cell, or copied as they were saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.operators.fields import select_analysis_columns
from recenzo.plans.cleaning import OUTCOME_COLUMN, CleaningRun, analysis_view, run_cleaning_job, screened_rows
from recenzo.sources.catalog import catalog_view
from recenzo.sources.storage import new_output_dir

TYPE = "recenzijas_tips"
REVIEW_COLUMNS = ("record_id", "gads_008", "autors_100_a", "recenzeta_darba_autors", "recenzetais_darbs", "publicetajs_vai_institucija", TYPE)


def compare_exports(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Records that two raw exports do not share, and what became of their reviews.

    Returns ``record_id``, ``change`` (``added``, ``removed`` or ``changed``), the names of the
    ``changed_fields``, and for each version its outcome (``clean`` or ``rejected``) and review
    type. Missing-value markers equal null, a column that one export lacks is null there, and of
    the copies of a record one counts.
    """
    names = sorted({*older.columns, *newer.columns} - {"record_id"})

    def version(table: DataFrame, side: str) -> DataFrame:
        cells = [F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in names]
        return catalog_view(table).dropDuplicates(["record_id"]).select("record_id", F.struct(*cells).alias(side))

    both = version(older, "before").join(version(newer, "after"), "record_id", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in names]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size("fields") > 0, "changed")
    changed = both.withColumn("fields", differing).withColumn("change", change).filter("change IS NOT NULL")
    fields = F.when(F.col("change") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("cells")) for s in ("before", "after")])
    versions = changed.select("record_id", "change", fields.alias("changed_fields"), F.explode(sides).alias("version")).filter("version.cells IS NOT NULL")

    # The text rules run on these records only; the comparison passes through them.
    compared = F.struct("change", "changed_fields", "version.side").alias("compared_version")
    judged = screened_rows(select_analysis_columns(versions.select("record_id", compared, "version.cells.*")))
    of_side = {s: F.col("compared_version.side") == s for s in ("before", "after")}
    return judged.groupBy("record_id").agg(
        F.first("compared_version.change").alias("change"),
        F.first("compared_version.changed_fields").alias("changed_fields"),
        *[F.max(F.when(here, F.col(OUTCOME_COLUMN))).alias(f"outcome_{s}") for s, here in of_side.items()],
        *[F.max(F.when(here, F.col(TYPE))).alias(f"type_{s}") for s, here in of_side.items()],
    )


def update_run(saved: CleaningRun, delivered: DataFrame) -> CleaningRun:
    """The results of an earlier run with new and changed records in place of the old ones.

    Only ``delivered``, raw records with markers as null, is cleaned. Its records replace those
    saved under their numbers, among the clean rows and the rejects. The updated tables go to a new folder, so the earlier run
    stays whole, and a job that fails half-way leaves nothing half updated.
    """
    fresh = run_cleaning_job(saved.spark, delivered)
    replaced = delivered.select("record_id").distinct()
    staying = saved.spark.read.parquet(saved.path).join(replaced, "record_id", "left_anti")
    updated = staying.unionByName(saved.spark.read.parquet(fresh.path), allowMissingColumns=True)
    path = new_output_dir(saved.spark, "updated")
    updated.write.partitionBy(OUTCOME_COLUMN).parquet(path)
    order = [*saved.working_order, *[c for c in fresh.working_order if c not in saved.working_order]]
    return CleaningRun(saved.spark, path, order, fresh.funnel, fresh.complete)


def current_reviews(run: CleaningRun) -> DataFrame:
    """What the clean table of a run says of each reviewed work; one row per record number."""
    return analysis_view(run.clean().select(*REVIEW_COLUMNS)).select(*REVIEW_COLUMNS).dropDuplicates(["record_id"])
