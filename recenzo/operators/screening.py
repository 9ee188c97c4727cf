"""Screening: which working rows are arts reviews, and why the others are not.

Both rules read raw subfield values (before any normalisation). A row fails
the role rule unless the article author's role is exactly ``aut`` or
``rev``; a null role fails too, which is why the predicate is wrapped in
``coalesce`` (``NOT (NULL IN ...)`` is null and would drop the row from both
outputs). Every input row ends in exactly one of the clean rows and the
rejects; a single ``filter_reason`` column tags the first rule a row fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenzo import config

ROLE_COLUMN = "autors_100_4"
GENRE_COLUMN = "prieksmets_zanrs_655_a"
GENRE_SUBDIVISION_COLUMN = "prieksmets_zanrs_655_x"


def role_passes(roles=config.REVIEW_ROLES) -> Column:
    """True when the article author's role is exactly one of ``roles``; never null."""
    return F.coalesce(F.col(ROLE_COLUMN).isin(*roles), F.lit(False))


def genre_passes(
    terms=config.REVIEW_GENRE_TERMS,
    subdivision_term: str = config.HISTORY_CRITICISM_TERM,
) -> Column:
    """True when the genre marks a review, a book review, or history and criticism.

    Lower-casing is Unicode-aware; nothing is folded or normalised, so a
    decomposed ``ā`` does not match. Null counts as empty.
    """
    genre = F.lower(F.coalesce(F.col(GENRE_COLUMN), F.lit("")))
    sub = F.lower(F.coalesce(F.col(GENRE_SUBDIVISION_COLUMN), F.lit("")))
    cond = sub.contains(subdivision_term)
    for term in terms:
        cond = cond | genre.contains(term)
    return cond


def filter_reason() -> Column:
    """The first rule a row fails, or null for a review."""
    return (
        F.when(~role_passes(), F.lit(config.REASON_ROLE))
        .when(~genre_passes(), F.lit(config.REASON_GENRE))
    )


def filter_author_role(working: DataFrame) -> DataFrame:
    """Working rows whose article author role passes; values unchanged."""
    return working.filter(role_passes())


def filter_review_genre(working: DataFrame) -> DataFrame:
    """Working rows passing both rules (role, then genre); values unchanged."""
    return working.filter(role_passes() & genre_passes())


def collect_rejects(working: DataFrame) -> DataFrame:
    """Every working row that fails a rule, tagged with ``filter_reason``.

    One scan with one ``CASE`` instead of a union of two filtered scans.
    """
    tagged = working.select("*", filter_reason().alias(config.REASON_COLUMN))
    return tagged.filter(F.col(config.REASON_COLUMN).isNotNull())


def funnel_counts() -> list[Column]:
    """Aggregate columns for the six screening counts."""
    role = role_passes()
    both = role & genre_passes()
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(role).alias("passed_role"),
        F.count_if(~role).alias("failed_role"),
        F.count_if(both).alias("passed_genre"),
        F.count_if(role & ~both).alias("failed_genre"),
        F.count_if(~both).alias("rejected"),
    ]


def funnel_counts_from_reason(reason: str = config.REASON_COLUMN) -> list[Column]:
    """The same six counts, read from an already computed ``filter_reason``."""
    r = F.col(reason)
    failed_role = F.coalesce(r == config.REASON_ROLE, F.lit(False))
    failed_genre = F.coalesce(r == config.REASON_GENRE, F.lit(False))
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~failed_role).alias("passed_role"),
        F.count_if(failed_role).alias("failed_role"),
        F.count_if(r.isNull()).alias("passed_genre"),
        F.count_if(failed_genre).alias("failed_genre"),
        F.count_if(r.isNotNull()).alias("rejected"),
    ]


def filter_funnel(working: DataFrame) -> DataFrame:
    """One row with the counts at each screening stage (a single aggregate)."""
    return working.agg(*funnel_counts())
