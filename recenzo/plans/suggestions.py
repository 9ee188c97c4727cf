"""Review types for records without a genre heading, learned from records that have one.

A record is compared with others of the same topic and the same kind of material (which of the
fields for books, films and institutions are filled). The closest group with enough records
names the commonest type. Which groups are worth asking is settled on records set aside.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.operators.screening import GENRE_COLUMN, GENRE_SUBDIVISION_COLUMN, role_passes
from recenzo.plans.cleaning import CLEAN, OUTCOME_COLUMN, load_working, screened_rows
from recenzo.sources.storage import materialize

log = logging.getLogger(__name__)

TOPIC = "prieksmets_temats_650_a"
MATERIAL_COLUMNS = (
    "recenzetais_izdevums_787_t", "recenzetais_izdevums_500_a", "recenzeta_filma_vai_izrade_630_a", "prieksmets_institucija_610_a",
)
NOT_A_REVIEW = "not a review"
#: Groups of records that may be asked, the closest first; ``everyone`` holds all.
WAYS = (
    ("everyone",),
    ("material", "everyone"),
    ("topic", "everyone"),
    ("topic", "material", "everyone"),
    ("topic_material", "topic", "material", "everyone"),
)
#: Records that a group needs before it is asked, except ``everyone``.
ENOUGH = 40
#: One record in so many is set aside.
ASIDE = 5


def _answer(rows: DataFrame, taught: DataFrame) -> DataFrame:
    """``rows`` with what each of their groups in ``taught`` answers: its commonest label and that label's share."""
    for group in WAYS[-1]:
        counts = taught.filter(F.col(group).isNotNull()).groupBy(group, "label").agg(F.count(F.lit(1)).alias("n"))
        told = counts.groupBy(group).agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("most"))
        share = (F.col("most.n") / F.col("size")).alias("confidence")
        answer = F.struct(F.col("most.label").alias("suggestion"), share).alias(f"of_{group}")
        rows = rows.join(told.filter((F.col("size") >= ENOUGH) | F.lit(group == "everyone")).select(group, answer), group, "left")
    return rows


def suggest_types(records: DataFrame) -> DataFrame:
    """``record_id``, ``suggestion`` and ``confidence`` for the records without a ``label``.

    ``records`` has ``record_id``, ``topic``, ``material`` and ``label``. The confidence is the
    suggested label's share in the group that was asked. How often suggestions are right on
    records set aside is logged. Without any label both are null.
    """
    groups = {"everyone": F.lit(True), "topic_material": F.when(F.col("topic").isNotNull(), F.to_json(F.struct("topic", "material")))}
    records = materialize(records.withColumns(groups))
    taught, aside = records.filter("label IS NOT NULL"), F.pmod(F.xxhash64("record_id"), F.lit(ASIDE)) == 0
    suggested = {way: F.coalesce(*[F.col(f"of_{group}") for group in way]) for way in WAYS}
    right = [F.avg((answer["suggestion"] == F.col("label")).cast("int")) for answer in suggested.values()]
    shares = [x or 0.0 for x in _answer(taught.filter(aside), taught.filter(~aside)).agg(*right).first()]
    best = max(range(len(WAYS)), key=lambda i: shares[i])
    log.info("suggested types are right for %.1f %% of the records set aside; the commonest type for %.1f %%", 100 * shares[best], 100 * shares[0])
    answer = suggested[WAYS[best]]
    return _answer(records.filter("label IS NULL"), taught).select("record_id", answer["suggestion"].alias("suggestion"), answer["confidence"].alias("confidence"))


def suggest_review_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested review types of the catalogue's records that have an author of a review but no genre heading."""
    working = load_working(spark, data_dir).filter(role_passes()).dropDuplicates(["record_id"])
    judged = F.col(GENRE_COLUMN).isNull() & F.col(GENRE_SUBDIVISION_COLUMN).isNull()
    material = F.concat(*[F.when(F.col(c).isNull(), "-").otherwise("+") for c in MATERIAL_COLUMNS]).alias("material")
    # Screening rewrites headings, so whether a record teaches is asked before it.
    hints = F.struct(F.col(TOPIC).alias("topic"), material, F.col(GENRE_COLUMN).isNotNull().alias("teaches")).alias("hints")
    screened = screened_rows(working.filter(judged | F.col(GENRE_COLUMN).isNotNull()).select("*", hints))
    label = F.when(F.col("hints.teaches"), F.when(F.col(OUTCOME_COLUMN) == CLEAN, F.col("recenzijas_tips")).otherwise(NOT_A_REVIEW))
    return suggest_types(screened.filter(~F.col("hints.teaches") | label.isNotNull()).select("record_id", "hints.topic", "hints.material", label.alias("label")))
