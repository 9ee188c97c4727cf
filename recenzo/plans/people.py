"""Who and what was reviewed: persons, reviewers, directors, publishers,
periodicals and reviewed works.

Person-level tables explode each clean row into at most eight mentions in
the same stage; counting then runs as partial aggregates, so a person or a
periodical that appears in a third of all reviews is pre-counted in every
task. Rankings use the distributed numbering of
:mod:`recenzo.operators.ranking`; the approximate jobs use mergeable
sketches (HyperLogLog++ and frequent items) instead of exact distinct sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions.subfields import marker_codes, subfield_codes, subfield_values
from recenzo.functions.text import strip_ws
from recenzo.operators.ranking import add_position
from recenzo.plans.cleaning import analysis_view, load_clean, load_review_columns

TYPE = "recenzijas_tips"
PERIODICAL = "avota_nosaukums_773_t"
INSTITUTION_KIND = "prieksmets_institucija_610_g"


def person_mentions(clean: DataFrame) -> DataFrame:
    """One row per non-empty normalised name: ``record_id, position, field, person``."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("person")) for c in config.PERSON_NAME_COLUMNS]
    )
    kept = F.filter(entries, lambda e: e["person"].isNotNull() & (e["person"] != ""))
    exploded = clean.select("record_id", F.posexplode(kept).alias("pos", "e"))
    return exploded.select(
        "record_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.field").alias("field"),
        F.col("e.person").alias("person"),
    )


def person_counts(clean: DataFrame) -> DataFrame:
    """Per person: clean rows naming them (once per row) and all mentions."""
    names = F.col("visas_personas")
    per_row = F.transform(
        F.array_distinct(names),
        lambda p: F.struct(p.alias("person"), F.size(F.filter(names, lambda q: q == p)).alias("times")),
    )
    exploded = clean.select(F.explode(per_row).alias("m"))
    return exploded.groupBy(F.col("m.person").alias("person")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("m.times").cast("long").alias("mentions"),
    )


def reviewer_years(view: DataFrame) -> DataFrame:
    reviewer = F.col("autors_100_a")
    return (
        view.filter(reviewer.isNotNull())
        .groupBy(reviewer.alias("reviewer"), F.col("gads"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def approx_reviewers_per_year(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per year (``rsd`` relative error)."""
    reviewer = F.col("autors_100_a")
    return (
        view.filter(reviewer.isNotNull() & F.col("gads").isNotNull())
        .groupBy("gads")
        .agg(F.approx_count_distinct(reviewer, rsd).alias("reviewers"))
    )


def director_counts(stage_rows: DataFrame) -> DataFrame:
    """Clean rows per director named in a subtitle credit, ranked."""
    names = F.array_distinct(F.filter(F.split(F.col("directors"), ", "), lambda n: n != ""))
    exploded = stage_rows.filter(F.col("directors").isNotNull()).select(F.explode(names).alias("director"))
    counts = exploded.groupBy("director").agg(F.count(F.lit(1)).alias("reviews"))
    return add_position(counts, [F.desc("reviews"), F.col("director")], "rank")


def ranked_counts(view: DataFrame, column: str, name: str) -> DataFrame:
    counts = view.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(name)).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return add_position(counts, [F.desc("reviews"), F.col(name)], "rank").select(name, "reviews", "rank")


def type_by_periodical(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col(PERIODICAL).isNotNull() & F.col(TYPE).isNotNull())
        .groupBy(F.col(PERIODICAL).alias("periodical"), F.col(TYPE))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def heavy_periodicals(view: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Periodicals with at least ``min_share`` of the clean rows that name one, from one sketch of frequent items.

    ``tracked`` items are followed at once; the larger it is against ``1 / min_share``, the
    closer the estimates. With fewer periodicals than that the counts are exact.
    """
    most = int(2 / min_share)
    named = view.filter(F.col(PERIODICAL).isNotNull())
    sketch = named.agg(F.expr(f"approx_top_k({PERIODICAL}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    return sketch.select(F.explode("top").alias("found"), "rows").filter(F.col("found.count") >= F.col("rows") * min_share).select(
        F.col("found.item").alias("periodical"), F.col("found.count").alias("reviews")
    )


def type_by_institution_kind(view: DataFrame) -> DataFrame:
    """Clean reviews per institution kind (610 g) and review type; null kinds and types left out."""
    return (
        view.filter(F.col(INSTITUTION_KIND).isNotNull() & F.col(TYPE).isNotNull())
        .groupBy(F.col(INSTITUTION_KIND).alias("institution_kind"), F.col(TYPE))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def work_catalog(view: DataFrame) -> DataFrame:
    """Distinct reviewed works with creator, review count, first and last year and types."""
    per_type = view.filter(F.col("recenzetais_darbs").isNotNull()).groupBy("recenzetais_darbs", "recenzeta_darba_autors", TYPE).agg(
        F.count(F.lit(1)).alias("reviews"), F.min("gads").alias("first_year"), F.max("gads").alias("last_year")
    )
    return per_type.groupBy("recenzetais_darbs", "recenzeta_darba_autors").agg(
        F.sum("reviews").alias("reviews"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.array_sort(F.collect_set(TYPE)).alias("types"),
    )


def reviewer_creator_pairs(view: DataFrame) -> DataFrame:
    """Reviewers with the creators whose works they reviewed: reviews, different works, first and last year.

    Creators are separated by commas; a review that names one twice counts once. Rows are
    first counted per work, so a pair with very many reviews moves few rows.
    """
    parts = F.transform(F.split("recenzeta_darba_autors", ","), strip_ws)
    creators = F.array_distinct(F.filter(parts, lambda c: c != ""))
    rows = view.filter(F.col("autors_100_a").isNotNull()).select(F.col("autors_100_a").alias("reviewer"), F.explode(creators).alias("creator"), "recenzetais_darbs", "gads")
    per_work = rows.groupBy("reviewer", "creator", "recenzetais_darbs").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("gads").alias("first_year"), F.max("gads").alias("last_year")
    )
    return per_work.groupBy("reviewer", "creator").agg(
        F.sum("reviews").alias("reviews"),
        F.count("recenzetais_darbs").alias("works"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def missing_work(clean: DataFrame) -> DataFrame:
    work = F.col("recenzetais_darbs")
    return clean.filter(work.isNull() | (work == "")).select(
        "record_id", "raksta_nosaukums_245_ab", "recenzetais_izdevums_500_a", TYPE
    )


# --- jobs over a data folder -------------------------------------------------


def _view(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return analysis_view(load_clean(spark, data_dir, columns))


def persons_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_mentions(load_clean(spark, data_dir, ("record_id", *config.PERSON_NAME_COLUMNS)))


def reviews_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_counts(load_clean(spark, data_dir, ["visas_personas"]))


def reviewer_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_years(_view(spark, data_dir, "autors_100_a", "gads_008"))


def approx_distinct_reviewers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reviewers_per_year(_view(spark, data_dir, "autors_100_a", "gads_008"))


def director_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return director_counts(load_review_columns(spark, data_dir, lambda order: ["directors"])).select(
        "director", "reviews", "rank"
    )


def publisher_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    column = "publicetajs_vai_institucija"
    return ranked_counts(_view(spark, data_dir, column), column, column)


def periodical_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_counts(_view(spark, data_dir, PERIODICAL), PERIODICAL, "periodical")


def review_type_by_periodical(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_by_periodical(_view(spark, data_dir, PERIODICAL, TYPE))


def reviews_by_institution_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per kind of institution reviewed (theatre, museum, ...) and review type."""
    return type_by_institution_kind(_view(spark, data_dir, INSTITUTION_KIND, TYPE))


def approx_review_counts_by_periodical(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_periodicals(_view(spark, data_dir, PERIODICAL))


def reviewed_work_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_catalog(_view(spark, data_dir, "recenzetais_darbs", "recenzeta_darba_autors", "gads_008", TYPE))


def who_reviewed_whom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which critics reviewed which authors and directors, how often and over which years."""
    return reviewer_creator_pairs(_view(spark, data_dir, "autors_100_a", "recenzeta_darba_autors", "recenzetais_darbs", "gads_008"))


def reviews_missing_work(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("record_id", "raksta_nosaukums_245_ab", "recenzetais_izdevums_500_a", "recenzetais_darbs", TYPE)
    return missing_work(load_clean(spark, data_dir, columns))


# --- reference SQL (DuckDB, over the stages of recenzo.plans.reference_sql) --

_MENTIONS_SQL = (
    "SELECT record_id, row_number() OVER () AS row_no, list_filter(["
    + ", ".join(f"{{'field': '{c}', 'person': {c}}}" for c in config.PERSON_NAME_COLUMNS)
    + "], lambda e: e.person IS NOT NULL AND e.person <> '') AS kept FROM clean"
)
PERSONS_EXPLODED_SQL = f"""
SELECT record_id, CAST(i AS INTEGER) AS position, kept[i].field AS field, kept[i].person AS person
FROM (SELECT record_id, kept, unnest(generate_series(1, len(kept))) AS i FROM ({_MENTIONS_SQL}))
"""
REVIEWS_PER_PERSON_SQL = f"""
SELECT person, count(DISTINCT row_no) AS reviews, count(*) AS mentions
FROM (SELECT row_no, kept[i].person AS person
      FROM (SELECT row_no, kept, unnest(generate_series(1, len(kept))) AS i FROM ({_MENTIONS_SQL})))
GROUP BY person
"""
REVIEWER_YEARLY_ACTIVITY_SQL = """
SELECT autors_100_a AS reviewer, gads, count(*) AS reviews FROM analysis
WHERE autors_100_a IS NOT NULL GROUP BY autors_100_a, gads
"""
DIRECTOR_REVIEW_COUNTS_SQL = """
SELECT director, reviews, CAST(row_number() OVER (ORDER BY reviews DESC, director) AS INTEGER) AS rank
FROM (SELECT director, count(*) AS reviews
      FROM (SELECT DISTINCT row_no, unnest(string_split(directors, ', ')) AS director
            FROM (SELECT row_number() OVER () AS row_no, directors FROM review_steps
                  WHERE directors IS NOT NULL))
      WHERE director <> '' GROUP BY director)
"""


def _ranked_sql(column: str, name: str) -> str:
    return f"""
SELECT {name}, reviews, CAST(row_number() OVER (ORDER BY reviews DESC, {name}) AS INTEGER) AS rank
FROM (SELECT {column} AS {name}, count(*) AS reviews FROM analysis
      WHERE {column} IS NOT NULL GROUP BY {column})
"""


PUBLISHER_REVIEW_COUNTS_SQL = _ranked_sql("publicetajs_vai_institucija", "publicetajs_vai_institucija")
PERIODICAL_REVIEW_COUNTS_SQL = _ranked_sql(PERIODICAL, "periodical")
REVIEW_TYPE_BY_PERIODICAL_SQL = f"""
SELECT {PERIODICAL} AS periodical, recenzijas_tips, count(*) AS reviews FROM analysis
WHERE {PERIODICAL} IS NOT NULL AND recenzijas_tips IS NOT NULL
GROUP BY {PERIODICAL}, recenzijas_tips
"""
REVIEWED_WORK_CATALOG_SQL = """
SELECT recenzetais_darbs, recenzeta_darba_autors, count(*) AS reviews,
       min(gads) AS first_year, max(gads) AS last_year,
       list_sort(coalesce(list(DISTINCT recenzijas_tips) FILTER (WHERE recenzijas_tips IS NOT NULL), [])) AS types
FROM analysis WHERE recenzetais_darbs IS NOT NULL
GROUP BY recenzetais_darbs, recenzeta_darba_autors
"""
WHO_REVIEWED_WHOM_SQL = r"""
SELECT reviewer, creator, count(*) AS reviews, count(DISTINCT recenzetais_darbs) AS works, min(gads) AS first_year, max(gads) AS last_year
FROM (SELECT DISTINCT row_no, reviewer, regexp_replace(part, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS creator, recenzetais_darbs, gads
      FROM (SELECT row_number() OVER () AS row_no, autors_100_a AS reviewer, unnest(string_split(recenzeta_darba_autors, ',')) AS part, recenzetais_darbs, gads
            FROM analysis WHERE autors_100_a IS NOT NULL AND recenzeta_darba_autors IS NOT NULL))
WHERE creator <> '' GROUP BY reviewer, creator
"""
REVIEWS_MISSING_WORK_SQL = """
SELECT record_id, raksta_nosaukums_245_ab, recenzetais_izdevums_500_a, recenzijas_tips FROM clean
WHERE recenzetais_darbs IS NULL OR recenzetais_darbs = ''
"""
REVIEWS_BY_INSTITUTION_KIND_SQL = f"""
SELECT {INSTITUTION_KIND} AS institution_kind, recenzijas_tips, count(*) AS reviews FROM analysis
WHERE {INSTITUTION_KIND} IS NOT NULL AND recenzijas_tips IS NOT NULL
GROUP BY {INSTITUTION_KIND}, recenzijas_tips
"""


def language_codes(cell: Column | str) -> Column:
    """Distinct language codes of a cell: the values of its letter markers, or the whole cell if it has none."""
    packed = F.arrays_zip(subfield_codes(cell).alias("code"), subfield_values(cell).alias("value"))
    letters = F.transform(F.filter(packed, lambda x: x["code"].rlike("[a-z]")), lambda x: x["value"])
    codes = F.when(F.size(marker_codes(cell)) > 0, letters).otherwise(F.array(strip_ws(cell)))
    return F.filter(F.array_distinct(codes), lambda c: c.isNotNull() & (c != ""))


def review_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per language code; a review in several languages counts once under each.

    Codes may be packed (``$$alav$$beng``). Reviews without a code count under a null language.
    """
    clean = load_clean(spark, data_dir, ("valoda_041",))
    languages = clean.select(F.explode_outer(language_codes("valoda_041")).alias("language"))
    return languages.groupBy("language").agg(F.count(F.lit(1)).alias("reviews"))
