"""Trend analysis of clean reviews: counts by type and year, shares and ranks.

Analysis reads clean rows the way they come back from the written table
(missing-value markers null again) with ``gads`` parsed from the year text.
Aggregations are hash aggregates with a map-side partial step, so a hot key
(one type can hold a third of all rows) is pre-counted in every task and
only one row per key and task is shuffled. Windows run over the aggregated
rows (a few per year and type), never over the reviews themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions.text import in_values
from recenzo.operators.ranking import add_position
from recenzo.operators.selection import sample_rows
from recenzo.plans.cleaning import analysis_view, load_clean
from recenzo.sources.results_csv import write_mode
from recenzo.sources.storage import new_output_dir

TYPE = "recenzijas_tips"


def clean_for_analysis(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean reviews of ``data_dir`` as analysis sees them (all columns, or ``columns``)."""
    return analysis_view(load_clean(spark, data_dir, columns))


# Clean columns behind the yearly counts.
YEARLY_COLUMNS = ("gads_008", TYPE)


def review_type_counts(clean: DataFrame) -> DataFrame:
    """``(recenzijas_tips, skaits)`` for every non-null type."""
    return clean.filter(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(F.count(F.lit(1)).alias("skaits"))


def keep_review_types(clean: DataFrame, types: Sequence[str] = config.CHARTED_TYPES) -> DataFrame:
    """Clean rows whose type is one of ``types`` (exact match; null never matches)."""
    return clean.filter(in_values(TYPE, types))


def yearly_counts(clean: DataFrame, types: Sequence[str] = config.CHARTED_TYPES) -> DataFrame:
    """``(gads, skaits, recenzijas_tips)`` per year and charted type; null years left out.

    One aggregation for all types instead of one pass per type.
    """
    kept = keep_review_types(clean, types).filter(F.col("gads").isNotNull())
    counts = kept.groupBy("gads", TYPE).agg(F.count(F.lit(1)).alias("skaits"))
    return counts.select("gads", "skaits", TYPE)


def since_year(yearly: DataFrame, first_year: int) -> DataFrame:
    return yearly.filter(F.col("gads") >= first_year)


def with_year_share(yearly: DataFrame) -> DataFrame:
    """Each type's share of its year's total over the charted types."""
    year_total = F.sum("skaits").over(Window.partitionBy("gads"))
    return yearly.select("gads", TYPE, "skaits", (F.col("skaits") / year_total).cast("double").alias("share"))


def with_rank_in_year(yearly: DataFrame) -> DataFrame:
    w = Window.partitionBy("gads").orderBy(F.desc("skaits"), F.col(TYPE))
    return yearly.select("gads", TYPE, "skaits", F.row_number().over(w).alias("rank"))


def with_previous_year(yearly: DataFrame) -> DataFrame:
    """Previous year with reviews of the same type, its count and the change."""
    w = Window.partitionBy(TYPE).orderBy("gads")
    prev_year = F.lag("gads").over(w)
    prev_count = F.lag("skaits").over(w)
    return yearly.select(
        "gads",
        TYPE,
        "skaits",
        prev_year.alias("previous_year"),
        prev_count.alias("previous_skaits"),
        (F.col("skaits") - prev_count).alias("change"),
    )


def year_totals(clean: DataFrame) -> DataFrame:
    """All clean reviews per year (null year included) and how many lack a type."""
    return clean.groupBy("gads").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col(TYPE).isNull()).alias("untyped"),
    )


def trend_report(clean: DataFrame, types: Sequence[str] = config.CHARTED_TYPES) -> DataFrame:
    """Per year and charted type: count, share of the year, and the type's overall rank."""
    yearly = yearly_counts(clean, types)
    shares = with_year_share(yearly)
    overall = yearly.groupBy(TYPE).agg(F.sum("skaits").alias("__total"))
    ranks = overall.select(
        TYPE, F.row_number().over(Window.orderBy(F.desc("__total"), F.col(TYPE))).alias("type_rank")
    )
    # ``ranks`` has at most one row per charted type.
    return shares.join(F.broadcast(ranks), TYPE).select("gads", TYPE, "skaits", "share", "type_rank")


def frequencies(clean: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` with its count and position (most frequent first)."""
    counts = clean.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return add_position(counts, [F.desc("n"), F.col("value")], "position").select("value", "n", "position")


# --- jobs over a data folder -------------------------------------------------


def count_by_review_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_type_counts(clean_for_analysis(spark, data_dir, [TYPE]))


def yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_counts(clean_for_analysis(spark, data_dir, YEARLY_COLUMNS))


def filter_review_types(spark: SparkSession, data_dir: str, types: Sequence[str] = config.CHARTED_TYPES) -> DataFrame:
    clean = clean_for_analysis(spark, data_dir)
    return keep_review_types(clean, types).drop("gads")


def trend_since_year(spark: SparkSession, data_dir: str, first_year: int = 2015) -> DataFrame:
    return since_year(yearly_review_counts(spark, data_dir), first_year)


def yearly_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_year_share(yearly_review_counts(spark, data_dir))


def rank_review_types(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_by_review_type(spark, data_dir)
    return add_position(counts, [F.desc("skaits"), F.col(TYPE)], "position").select(TYPE, "skaits", "position")


def type_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rank_in_year(yearly_review_counts(spark, data_dir))


def yearly_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_previous_year(yearly_review_counts(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_totals(clean_for_analysis(spark, data_dir, YEARLY_COLUMNS))


def review_trend_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Writes the trend report table and returns it as written."""
    report = trend_report(clean_for_analysis(spark, data_dir, YEARLY_COLUMNS))
    output_dir = output_dir or new_output_dir(spark, "review_trend_report")
    report.write.mode(write_mode(replace)).parquet(output_dir)
    return spark.read.parquet(output_dir)


def value_frequencies(spark: SparkSession, data_dir: str, column: str = "recenzetais_darbs") -> DataFrame:
    return frequencies(clean_for_analysis(spark, data_dir, [column]), column)


def sample_reviews(spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42) -> DataFrame:
    columns = ("record_id", "recenzetais_darbs", "publicetajs_vai_institucija", TYPE)
    return sample_rows(load_clean(spark, data_dir, columns), size, seed).select(*columns)


#: Where the release of a reviewed work may stand, the best source first.
RELEASE_COLUMNS = ("recenzetais_izdevums_787_d", "recenzetais_izdevums_500_a", "recenzeta_filma_vai_izrade_630_f")


def review_delays(view: DataFrame) -> DataFrame:
    """Per year and review type: reviews of works with a known release year, and how many years later they came.

    The release year is the last number of four digits in the first of ``RELEASE_COLUMNS`` that
    has one. Reviews dated before it count as ``early``, a hint at wrong dates, and stay
    out of ``median_years``.
    """
    years = [F.expr(rf"try_element_at(regexp_extract_all({c}, r'(?<![0-9])[0-9]{{4}}(?![0-9])', 0), -1)") for c in RELEASE_COLUMNS]
    delay = F.col("gads") - F.coalesce(*years).cast("int")
    rows = view.select("gads", TYPE, delay.alias("delay")).filter(F.col("delay").isNotNull() & F.col(TYPE).isNotNull())
    return rows.groupBy("gads", TYPE).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.percentile(F.when(F.col("delay") >= 0, F.col("delay")), 0.5).alias("median_years"),
    )


def review_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many years after a work's release its reviews appear, per year and review type."""
    return review_delays(clean_for_analysis(spark, data_dir, ("gads_008", TYPE, *RELEASE_COLUMNS)))


# --- reference SQL (DuckDB, over the stages of recenzo.plans.reference_sql) --

_CHARTED_SQL = ", ".join("'" + t + "'" for t in config.CHARTED_TYPES)

COUNT_BY_REVIEW_TYPE_SQL = """
SELECT recenzijas_tips, count(*) AS skaits FROM analysis
WHERE recenzijas_tips IS NOT NULL GROUP BY recenzijas_tips
"""
YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT gads, count(*) AS skaits, recenzijas_tips FROM analysis
WHERE recenzijas_tips IN ({_CHARTED_SQL}) AND gads IS NOT NULL
GROUP BY gads, recenzijas_tips
"""
TREND_SINCE_YEAR_SQL = f"SELECT * FROM ({YEARLY_REVIEW_COUNTS_SQL}) WHERE gads >= 2015"
YEARLY_TYPE_SHARE_SQL = f"""
SELECT gads, recenzijas_tips, skaits, skaits / sum(skaits) OVER (PARTITION BY gads) AS share
FROM ({YEARLY_REVIEW_COUNTS_SQL})
"""
RANK_REVIEW_TYPES_SQL = f"""
SELECT recenzijas_tips, skaits,
       CAST(row_number() OVER (ORDER BY skaits DESC, recenzijas_tips) AS INTEGER) AS position
FROM ({COUNT_BY_REVIEW_TYPE_SQL})
"""
VALUE_FREQUENCIES_SQL = """
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS position
FROM (SELECT recenzetais_darbs AS value, count(*) AS n FROM analysis
      WHERE recenzetais_darbs IS NOT NULL GROUP BY recenzetais_darbs)
"""
REVIEWS_PER_YEAR_SQL = """
SELECT gads, count(*) AS reviews, count(*) FILTER (WHERE recenzijas_tips IS NULL) AS untyped
FROM analysis GROUP BY gads
"""
YEARLY_TYPE_CHANGE_SQL = f"""
SELECT gads, recenzijas_tips, skaits,
       lag(gads) OVER w AS previous_year,
       lag(skaits) OVER w AS previous_skaits,
       skaits - lag(skaits) OVER w AS change
FROM ({YEARLY_REVIEW_COUNTS_SQL})
WINDOW w AS (PARTITION BY recenzijas_tips ORDER BY gads)
"""
TYPE_RANK_BY_YEAR_SQL = f"""
SELECT gads, recenzijas_tips, skaits,
       CAST(row_number() OVER (PARTITION BY gads ORDER BY skaits DESC, recenzijas_tips) AS INTEGER) AS rank
FROM ({YEARLY_REVIEW_COUNTS_SQL})
"""
REVIEW_TREND_REPORT_SQL = f"""
SELECT y.gads, y.recenzijas_tips, y.skaits,
       y.skaits / sum(y.skaits) OVER (PARTITION BY y.gads) AS share,
       r.type_rank
FROM ({YEARLY_REVIEW_COUNTS_SQL}) y
JOIN (SELECT recenzijas_tips,
             CAST(row_number() OVER (ORDER BY sum(skaits) DESC, recenzijas_tips) AS INTEGER) AS type_rank
      FROM ({YEARLY_REVIEW_COUNTS_SQL}) GROUP BY recenzijas_tips) r
  USING (recenzijas_tips)
"""
FILTER_REVIEW_TYPES_SQL = f"""
SELECT * EXCLUDE (gads) FROM analysis WHERE recenzijas_tips IN ({_CHARTED_SQL})
"""
_RELEASE_YEARS = ", ".join(f"list_filter(regexp_extract_all({c}, '[0-9]+'), lambda x: length(x) = 4)[-1]" for c in RELEASE_COLUMNS)
REVIEW_DELAY_REPORT_SQL = f"""
SELECT gads, recenzijas_tips, count(*) AS reviews, count(*) FILTER (WHERE delay < 0) AS early,
       CAST(median(delay) FILTER (WHERE delay >= 0) AS DOUBLE) AS median_years
FROM (SELECT gads, recenzijas_tips, gads - CAST(coalesce({_RELEASE_YEARS}) AS INTEGER) AS delay FROM analysis)
WHERE delay IS NOT NULL AND recenzijas_tips IS NOT NULL
GROUP BY gads, recenzijas_tips
"""
