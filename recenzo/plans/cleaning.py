"""The cleaning job: raw catalogue records to clean reviews and tagged rejects.

The whole job is one narrow plan: scan, unpack subfields, screen, normalise
and harmonise, with no shuffle and no Python worker. Catalyst prunes it to
the columns a caller uses, so an analysis that needs only the genre reads
only the genre and role fields from Parquet.

Written outputs come from a single pass: every working row is tagged clean
or rejected and written once to a table partitioned by ``outcome``. Clean
rows carry their normalised values and derived columns, rejected rows their
raw values and ``filter_reason``; reading one outcome prunes to its folder.
The six screening counts are gathered during that same write with
``observe`` instead of extra scans.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions.text import null_tokens, parse_year
from recenzo.operators.fields import (
    drop_unused_fields,
    pass_through_columns,
    raw_fields_of,
    select_analysis_columns,
    working_order,
)
from recenzo.operators.harmonize import REVIEW_STEPS, review_rows
from recenzo.operators.normalize import Env, env_of, select_env
from recenzo.operators.screening import (
    GENRE_COLUMN,
    GENRE_SUBDIVISION_COLUMN,
    ROLE_COLUMN,
    collect_rejects,
    filter_reason,
    filter_review_genre,
    funnel_counts_from_reason,
)
from recenzo.plans.verification import fingerprint
from recenzo.sources.catalog import catalog_view, read_catalog, read_table
from recenzo.sources.results_csv import write_mode
from recenzo.sources.storage import new_output_dir

log = logging.getLogger(__name__)

OUTCOME_COLUMN = "outcome"
CLEAN = "clean"
REJECTED = "rejected"


def clean_review_rows(working: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean table from the working table: kept rows, normalised and harmonised.

    ``columns`` keeps only some clean columns (in clean order); only their
    expressions are built.
    """
    kept = filter_review_genre(working)
    return finish_review_rows(kept, working.columns, columns)


def finish_review_rows(kept: DataFrame, order: list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Normalise and harmonise rows that passed screening; clean column order."""
    env = env_of(kept)
    for step in REVIEW_STEPS:
        env = step(env)
    names = [c for c in (*order, *config.DERIVED_COLUMNS) if columns is None or c in columns]
    return kept.select(*select_env(env, names))


def review_stage_rows(working: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Kept rows with every intermediate column (extracted and resolved helpers), or ``columns``."""
    return review_rows(filter_review_genre(working), columns)


def load_working(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working table of the catalogue in ``data_dir``."""
    return select_analysis_columns(read_catalog(spark, data_dir))


def load_clean(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean reviews of the catalogue in ``data_dir`` (lazy; nothing written), or some of their columns.

    With ``columns``, only the subfields and raw fields those columns depend
    on are extracted (see :func:`load_review_columns`).
    """
    if columns is None:
        return clean_review_rows(load_working(spark, data_dir))
    return load_review_columns(
        spark, data_dir, lambda order: [c for c in (*order, *config.DERIVED_COLUMNS) if c in columns]
    )


def load_review_columns(
    spark: SparkSession, data_dir: str, names: Callable[[list[str]], list[str]]
) -> DataFrame:
    """Kept rows with some columns of the review steps (clean or helper columns).

    ``names`` maps the working column order to the columns wanted. Their
    expressions are built first over a working table that notes which of its
    columns they read; then only those subfields, and only the raw fields
    they come from, are extracted and read.
    """
    table = read_table(spark, data_dir, "catalog_records")
    raw_columns = table.columns
    order = working_order(raw_columns)
    used = {ROLE_COLUMN, GENRE_COLUMN, GENRE_SUBDIVISION_COLUMN}
    env = Env({c: (lambda c=c: (used.add(c), F.col(c))[1]) for c in order})
    for step in REVIEW_STEPS:
        env = step(env)
    selected = select_env(env, names(order))
    raw = catalog_view(table, raw_fields_of(used, raw_columns))
    kept = filter_review_genre(select_analysis_columns(raw, only=used))
    return kept.select(*selected)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected working rows with their reasons (lazy; nothing written)."""
    return collect_rejects(load_working(spark, data_dir))


def analysis_view(clean: DataFrame) -> DataFrame:
    """Clean rows as the analysis reads them back from the written table.

    Missing-value markers become null again (so ``""`` and a heading that
    became ``NA`` count as missing), and ``gads`` holds the parsed year.
    """
    cols = []
    for f in clean.schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(null_tokens(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    if "gads_008" in clean.columns:
        cols.append(parse_year("gads_008").alias("gads"))
    return clean.select(*cols)


# Working columns the normalisation reads, and those it rewrites in place.
NORMALIZED_INPUTS = (
    *config.PERSON_NAME_COLUMNS,
    "raksta_nosaukums_245_a",
    "raksta_nosaukums_245_b",
    "prieksmets_zanrs_655_a",
    "prieksmets_institucija_610_a",
    "recenzetais_izdevums_500_a",
    "recenzetais_izdevums_787_a",
    "recenzetais_izdevums_787_t",
    "recenzetais_izdevums_787_d",
    "recenzeta_filma_vai_izrade_630_a",
)
REWRITTEN_COLUMNS = (
    *config.PERSON_NAME_COLUMNS,
    "raksta_nosaukums_245_a",
    "prieksmets_zanrs_655_a",
    "prieksmets_institucija_610_a",
)


def screened_rows(working: DataFrame) -> DataFrame:
    """Every working row once, tagged with ``outcome``; one table for both outputs.

    Clean rows hold normalised values and the derived columns; rejected rows
    hold their raw working values, the reason, and null derived columns. The
    normalisation inputs are nulled for rejected rows inside the expressions,
    so the text rules cost nothing there.
    """
    order = list(working.columns)
    tagged = working.select("*", filter_reason().alias(config.REASON_COLUMN))
    is_clean = F.col(config.REASON_COLUMN).isNull()
    env = env_of(tagged).with_columns({c: (lambda e, c=c: F.when(is_clean, e[c])) for c in NORMALIZED_INPUTS})
    for step in REVIEW_STEPS:
        env = step(env)
    cols = []
    for c in order:
        if c in REWRITTEN_COLUMNS:
            cols.append(F.when(is_clean, env[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return tagged.select(
        *cols,
        *[F.when(is_clean, env[c]).alias(c) for c in config.DERIVED_COLUMNS],
        F.col(config.REASON_COLUMN),
        F.when(is_clean, F.lit(CLEAN)).otherwise(F.lit(REJECTED)).alias(OUTCOME_COLUMN),
    )


class CleaningRun:
    """Outputs of one run of the cleaning job.

    ``complete`` tells whether every input row was written exactly once; null if not checked.
    """

    def __init__(self, spark: SparkSession, path: str, working_order: list[str], funnel: dict, complete: bool | None = None):
        self.complete = complete
        self.spark = spark
        self.path = path
        self.working_order = working_order
        self.funnel = funnel

    def _outcome(self, outcome: str) -> DataFrame:
        table = self.spark.read.parquet(self.path)
        return table.filter(F.col(OUTCOME_COLUMN) == outcome)

    def clean(self) -> DataFrame:
        return self._outcome(CLEAN).select(*self.working_order, *config.DERIVED_COLUMNS)

    def rejects(self) -> DataFrame:
        return self._outcome(REJECTED).select(*self.working_order, config.REASON_COLUMN)


def run_cleaning_job(
    spark: SparkSession, catalog: DataFrame, output_dir: str | None = None, replace: bool = False
) -> CleaningRun:
    """Run the job on a raw catalogue (markers already null) and write its outputs.

    One pass writes clean rows and rejects to ``output_dir`` (default: a new
    folder) partitioned by ``outcome``; the funnel counts are observed during
    the write and logged. A lost or doubled row is logged as an error. An existing
    ``output_dir`` is replaced only when ``replace`` is true.
    """
    output_dir = output_dir or new_output_dir(spark, "cleaning")
    catalog = drop_unused_fields(catalog)
    unchanged, arrived = pass_through_columns(catalog.columns), Observation("catalogue_rows")
    working = select_analysis_columns(catalog.observe(arrived, *fingerprint(unchanged)))
    screened = screened_rows(working)
    observation = Observation("screening_funnel")
    observed = screened.observe(observation, *funnel_counts_from_reason())
    observed.write.mode(write_mode(replace)).partitionBy(OUTCOME_COLUMN).parquet(output_dir)
    funnel = dict(observation.get)
    log_funnel(funnel)
    written = spark.read.parquet(output_dir).agg(*fingerprint(unchanged)).first().asDict()
    complete = written == dict(arrived.get)
    if not complete:
        log.error("rows were lost or doubled: %s of %s were written to %s", written["rows"], arrived.get["rows"], output_dir)
    return CleaningRun(spark, output_dir, list(working.columns), funnel, complete)


def log_funnel(funnel: dict) -> None:
    log.info(
        "screening: %(input_rows)d rows in; %(passed_role)d passed and %(failed_role)d failed the role rule; "
        "%(passed_genre)d passed and %(failed_genre)d failed the genre rule; %(rejected)d rejected",
        funnel,
    )


def funnel_of_written(table: DataFrame) -> dict:
    """The six screening counts of a written outcome table (reads one column)."""
    return table.agg(*funnel_counts_from_reason()).first().asDict()


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job over ``catalog_records``: writes both outputs, returns the clean rows."""
    return run_cleaning_job(spark, read_catalog(spark, data_dir)).clean()



# Reference SQL (DuckDB) for the clean table, over the stage ``clean`` of
# recenzo.plans.reference_sql, which states the whole job in SQL.
CLEAN_REVIEWS_SQL = "SELECT * FROM clean"
