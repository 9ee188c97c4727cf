"""Clean reviews as linked tables, and the people behind differently spelled names.

Keys are digests of what they stand for, so every run gives a work or a person the same key
without looking at earlier runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.functions.text import WS
from recenzo.functions.unicode import nfc
from recenzo.plans.cleaning import load_clean
from recenzo.sources.storage import materialize, new_output_dir


def write_linked_tables(clean: DataFrame, output_dir: str) -> None:
    """Write ``works``, ``persons`` and ``reviews`` below a new folder.

    A work is a title with its creator, who may be unknown; a person is a name as it is written.
    A review has the key of its work, null without a title, and those of its persons in
    their order. Copies of a record count once, and empty texts are null.
    """
    title, creator, kind = (F.nullif(F.col(c), F.lit("")) for c in ("recenzetais_darbs", "recenzeta_darba_autors", "recenzijas_tips"))
    rows = materialize(
        clean.dropDuplicates(["record_id"])
        .select("record_id", kind.alias("recenzijas_tips"), title.alias("title"), creator.alias("creator"), F.col("visas_personas").alias("persons"))
        # JSON leaves out an unknown creator, so it differs from every name.
        .withColumn("work_id", F.when(F.col("title").isNotNull(), F.sha2(F.to_json(F.struct("title", "creator")), 256)))
    )
    person_id = F.sha2("person", 256).alias("person_id")
    tables = {
        "works": rows.filter("work_id IS NOT NULL").select("work_id", "title", "creator").distinct(),
        "persons": rows.select(F.explode("persons").alias("person")).distinct().select(person_id, "person"),
        "reviews": rows.select("record_id", "recenzijas_tips", "work_id", F.transform("persons", lambda p: F.sha2(p, 256)).alias("person_ids")),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(output_dir, name))


def read_linked_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Written reviews with the titles, creators and persons that their keys stand for."""
    works, persons, reviews = (spark.read.parquet(os.path.join(path, name)) for name in ("works", "persons", "reviews"))
    named = (
        reviews.select("record_id", F.posexplode("person_ids").alias("place", "person_id")).join(persons, "person_id")
        .groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("place", "person"))).alias("named"))
    )
    none = F.array().cast("array<string>")
    return reviews.join(works, "work_id", "left").join(named, "record_id", "left").select(
        "record_id", "recenzijas_tips", "work_id", "title", "creator", "person_ids", F.coalesce("named.person", none).alias("persons")
    )


def publish_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews of a catalogue as linked tables and read the reviews back through their keys."""
    path = new_output_dir(spark, "linked")
    write_linked_tables(load_clean(spark, data_dir, ["record_id", "recenzijas_tips", "recenzetais_darbs", "recenzeta_darba_autors", "visas_personas"]), path)
    return read_linked_reviews(spark, path)


def unify_names(names: DataFrame) -> DataFrame:
    """The common form of every spelling in ``names`` (one column ``person``, a row per mention).

    Two spellings name one person if their words are the same, whatever their case, Unicode form,
    periods and commas. A name that begins with an initial also belongs to the only person whose
    other words are the same and whose first name begins so; if there are several, it stands
    alone. The common form is the most mentioned one with a full first name, if there is any.
    Returns ``person``, ``common_name`` and ``mentions``; null names are left out.
    """
    counts = names.filter("person IS NOT NULL").groupBy("person").agg(F.count(F.lit(1)).alias("mentions"))
    words = F.filter(F.split("folded", rf"(?:{WS}|[.,])+"), lambda w: w != "")
    letter = F.regexp_extract("first", r"\A\p{L}\p{M}*+", 0)
    spelled = materialize(
        counts.withColumn("folded", nfc(F.lower("person"))).withColumn("words", words)
        .withColumn("first", F.coalesce(F.get("words", F.lit(0)), F.lit("")))
        .withColumn("others", F.array_join(F.slice("words", 2, F.size("words") + 1), " "))
        .withColumn("letter", letter)
        .select("person", "mentions", "first", "others", "letter", ((F.col("letter") != "") & (F.col("letter") == F.col("first"))).alias("short"))
    )
    only = (
        spelled.filter("NOT short AND letter != '' AND others != ''").groupBy("letter", "others")
        .agg(F.min("first").alias("full"), F.max("first").alias("last")).filter("full = last")
        .select("letter", "others", "full", F.lit(True).alias("short"))
    )
    known = spelled.join(only, ["short", "letter", "others"], "left").withColumn("first", F.coalesce("full", "first"))
    common = known.groupBy("first", "others").agg(F.min(F.struct("short", -F.col("mentions"), "person")).alias("best"))
    return known.join(common, ["first", "others"]).select("person", F.col("best.person").alias("common_name"), "mentions")


def unify_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common form of every person's name in the clean reviews."""
    return unify_names(load_clean(spark, data_dir, ["visas_personas"]).select(F.explode("visas_personas").alias("person")))
