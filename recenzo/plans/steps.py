"""Single cleaning steps shown on the rows they apply to.

Each job runs the screening on the catalogue of a data folder and returns
``record_id`` with the columns one step produces, exactly as the full job
computes them. Column pruning keeps only that step's expressions in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recenzo import config
from recenzo.functions.text import strip_periods
from recenzo.operators.screening import filter_review_genre
from recenzo.plans.cleaning import load_review_columns, load_working


def _stage(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_review_columns(spark, data_dir, lambda order: ["record_id", *columns])


def normalize_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, *config.PERSON_NAME_COLUMNS)


def collect_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "visas_personas")


def build_full_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "raksta_nosaukums_245_ab")


def strip_heading_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings after period removal only (the full job then aliases the institution)."""
    kept = filter_review_genre(load_working(spark, data_dir))
    return kept.select(
        "record_id",
        *[strip_periods(c).alias(c) for c in ("prieksmets_zanrs_655_a", "prieksmets_institucija_610_a")],
    )


def trim_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "raksta_nosaukums_245_a")


def alias_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "prieksmets_institucija_610_a")


def extract_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "directors")


def extract_quoted_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "quoted_title")


def extract_note_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "note_author")


def extract_note_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "note_title")


def extract_note_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "note_publisher")


def resolve_book_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "book_author", "book_title", "book_publisher")


def resolve_work_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "recenzeta_darba_autors")


def resolve_work_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "recenzetais_darbs")


def resolve_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "publicetajs_vai_institucija")


def classify_review_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "recenzijas_tips")


# --- reference SQL (DuckDB, over the stage review_steps of recenzo.plans.reference_sql) --


def _step_sql(*columns: str) -> str:
    return "SELECT record_id, " + ", ".join(columns) + " FROM review_steps"


NORMALIZE_PERSON_NAMES_SQL = _step_sql(*[f"n_{c} AS {c}" for c in config.PERSON_NAME_COLUMNS])
COLLECT_PERSONS_SQL = _step_sql("visas_personas")
BUILD_FULL_TITLE_SQL = _step_sql("raksta_nosaukums_245_ab")
STRIP_HEADING_PERIODS_SQL = _step_sql(
    "genre_clean AS prieksmets_zanrs_655_a", "institution_clean AS prieksmets_institucija_610_a"
)
TRIM_TITLE_SQL = _step_sql("title_trimmed AS raksta_nosaukums_245_a")
ALIAS_INSTITUTION_SQL = _step_sql("institution_final AS prieksmets_institucija_610_a")
EXTRACT_DIRECTORS_SQL = _step_sql("directors")
EXTRACT_QUOTED_TITLE_SQL = _step_sql("quoted_title")
EXTRACT_NOTE_AUTHOR_SQL = _step_sql("note_author")
EXTRACT_NOTE_TITLE_SQL = _step_sql("note_title")
EXTRACT_NOTE_PUBLISHER_SQL = _step_sql("note_publisher")
RESOLVE_BOOK_FIELDS_SQL = _step_sql("book_author", "book_title", "book_publisher")
RESOLVE_WORK_AUTHOR_SQL = _step_sql("recenzeta_darba_autors")
RESOLVE_WORK_TITLE_SQL = _step_sql("recenzetais_darbs")
RESOLVE_PUBLISHER_SQL = _step_sql("publicetajs_vai_institucija")
CLASSIFY_REVIEW_TYPE_SQL = _step_sql("recenzijas_tips")
