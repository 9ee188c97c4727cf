"""Harmonisation: one reviewed work, creator, publisher and type per review.

Each value is chosen from several sources in a fixed order with
``coalesce``; the sources are columns of the same row, so nothing is joined.
An empty book field counts as missing, but an empty quoted title is kept and
blocks the fallback to the film or performance title. Steps work on the
column map of :mod:`recenzo.operators.normalize`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions import text as T
from recenzo.operators.normalize import NORMALIZE_STEPS, Env, apply_steps


def book_fields_step(env: Env) -> Env:
    """``book_author``, ``book_title``, ``book_publisher``: the structured field, else the note."""
    return env.with_columns(
        {
            "book_author": lambda e: F.coalesce(T.normalize_name(e["recenzetais_izdevums_787_a"]), e["note_author"]),
            "book_title": lambda e: F.coalesce(e["recenzetais_izdevums_787_t"], e["note_title"]),
            "book_publisher": lambda e: F.coalesce(e["recenzetais_izdevums_787_d"], e["note_publisher"]),
        }
    )


def work_author_step(env: Env) -> Env:
    """The non-empty book author, else the directors."""
    return env.with_columns(
        {"recenzeta_darba_autors": lambda e: F.coalesce(F.nullif(e["book_author"], F.lit("")), e["directors"])}
    )


def work_title_step(env: Env) -> Env:
    """Non-empty book title, else quoted title, else film title; cut at the first colon."""
    def title(e: Env) -> Column:
        source = F.coalesce(
            F.nullif(e["book_title"], F.lit("")),
            e["quoted_title"],
            e["recenzeta_filma_vai_izrade_630_a"],
        )
        return T.before_first_colon(source)

    return env.with_columns({"recenzetais_darbs": title})


def publisher_step(env: Env) -> Env:
    """Non-empty book publisher, else the cleaned institution; reduced after a colon."""
    def publisher(e: Env) -> Column:
        source = F.coalesce(F.nullif(e["book_publisher"], F.lit("")), e["prieksmets_institucija_610_a"])
        return T.after_first_colon(source)

    return env.with_columns({"publicetajs_vai_institucija": publisher})


def review_type_step(env: Env, genres=config.LITERATURE_GENRES) -> Env:
    """Literature genres become one literature type; other genres name themselves."""
    def review_type(e: Env) -> Column:
        genre = e["prieksmets_zanrs_655_a"]
        return F.when(T.in_values(genre, genres), F.lit(config.LITERATURE_TYPE)).otherwise(genre)

    return env.with_columns({"recenzijas_tips": review_type})


HARMONIZE_STEPS = (book_fields_step, work_author_step, work_title_step, publisher_step, review_type_step)
REVIEW_STEPS = (*NORMALIZE_STEPS, *HARMONIZE_STEPS)


def review_rows(df: DataFrame, columns=None) -> DataFrame:
    """Screened-in working rows with every normalised, extracted and resolved column (or ``columns``)."""
    return apply_steps(df, *REVIEW_STEPS, columns=columns)


def resolve_book_fields(df: DataFrame) -> DataFrame:
    return apply_steps(df, *NORMALIZE_STEPS, book_fields_step)


def resolve_work_author(df: DataFrame) -> DataFrame:
    return apply_steps(df, *NORMALIZE_STEPS, book_fields_step, work_author_step)


def resolve_work_title(df: DataFrame) -> DataFrame:
    return apply_steps(df, *NORMALIZE_STEPS, book_fields_step, work_title_step)


def resolve_publisher(df: DataFrame) -> DataFrame:
    return apply_steps(df, *NORMALIZE_STEPS, book_fields_step, publisher_step)


def classify_review_type(df: DataFrame) -> DataFrame:
    return apply_steps(df, *NORMALIZE_STEPS, review_type_step)
