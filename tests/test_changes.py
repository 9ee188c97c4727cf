"""Comparing exports, updating saved results, linked tables and common names, on odd records and made-up names."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recenzo.plans.changes import compare_exports, current_reviews, update_run
from recenzo.plans.cleaning import load_clean, load_rejects, run_cleaning_job
from recenzo.plans.linked import publish_linked_tables, unify_names
from recenzo.sources.catalog import catalog_view, read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def exports(spark, folder):
    """An older export without every fifth record and with other cells in some, and a newer one without every seventh."""
    table = read_table(spark, folder, "catalog_records")
    genre = F.when(F.col("record_id") % 3 == 0, "$$aOperas recenzijas.").otherwise(F.col("prieksmets_zanrs_655"))
    return table.filter("record_id % 5 != 0").withColumn("prieksmets_zanrs_655", genre), table.filter("record_id % 7 != 0").drop("udk_080")


def test_compared_exports(spark, exports):
    found = {r["record_id"]: r.asDict() for r in compare_exports(*exports).collect()}
    older, newer = ({r["record_id"]: r.asDict() for r in catalog_view(t).collect()} for t in exports)
    outcomes = []
    for table in exports:
        run = run_cleaning_job(spark, catalog_view(table))
        kept = {r["record_id"]: ("clean", r["recenzijas_tips"]) for r in run.clean().collect()}
        outcomes.append(kept | {r["record_id"]: ("rejected", None) for r in run.rejects().collect()})
    want = {}
    for i in older.keys() | newer.keys():
        a, b = older.get(i), newer.get(i)
        fields = sorted(c for c in a if a[c] != b.get(c)) if a and b else []
        if fields or not a or not b:
            before, after = (o.get(i, (None, None)) for o in outcomes)
            want[i] = {
                "record_id": i, "change": "changed" if fields else "removed" if a else "added", "changed_fields": fields,
                "outcome_before": before[0], "outcome_after": after[0], "type_before": before[1], "type_after": after[1],
            }
    assert found == want and {r["change"] for r in want.values()} == {"added", "removed", "changed"}
    assert compare_exports(exports[0], exports[0]).count() == 0


def test_updated_results_equal_a_full_run(spark, folder, exports):
    table = read_table(spark, folder, "catalog_records")
    delivered = catalog_view(table.filter("record_id % 5 = 0 OR record_id % 3 = 0"))
    once = update_run(run_cleaning_job(spark, catalog_view(exports[0])), delivered)
    twice = update_run(once, delivered)
    for run in (once, twice):
        for got, want in ((run.clean(), load_clean(spark, folder)), (run.rejects(), load_rejects(spark, folder))):
            assert got.columns == want.columns and Counter(map(str, got.collect())) == Counter(map(str, want.collect()))
    assert current_reviews(once).count() == load_clean(spark, folder).select("record_id").distinct().count()


def test_linked_tables_lead_back_to_the_reviews(spark, folder):
    clean = {r["record_id"]: r for r in load_clean(spark, folder).collect()}
    found = publish_linked_tables(spark, folder).collect()
    assert len(found) == len(clean)
    keys = {}
    for row in found:
        review = clean[row["record_id"]]
        title = review["recenzetais_darbs"] or None
        assert (row["title"], row["creator"]) == (title, (review["recenzeta_darba_autors"] or None) if title else None)
        assert row["persons"] == review["visas_personas"] and (row["work_id"] is None) == (title is None)
        for key, value in [(row["work_id"], (row["title"], row["creator"])), *zip(row["person_ids"], row["persons"])]:
            assert keys.setdefault(key, value) == value
    assert len(keys) == len(set(keys.values()))


def test_spellings_of_one_person(spark):
    # Made-up names.
    names = [
        "Anna Ozola", "ANNA  OZOLA", "Anna Ozola", "A. Ozola", "A Ozola.", "J. Kalns", "Jānis Kalns", "Juris Kalns", "J. Kalns", "Janis Kalns",
        "Jānis Kalns", "Jānis Kalns", "Jānis Kalns", "A.", "Anna", ".", ",", "", "Z. Liepa", "z liepa", "Ž. Liepa", "Žanis Liepa", "Anna-Marija Bērza", "A. Bērza", "A. B. Egle", "Arvīds B. Egle", None,
    ]
    mentions = Counter(n for n in names if n is not None)
    words = {n: tuple(w for w in re.split(r"[\s.,]+", unicodedata.normalize("NFC", n).lower()) if w) for n in mentions}
    person = {}
    for name, own in words.items():
        full = {w for w in words.values() if len(own) > 1 and len(own[0]) == 1 and w[1:] == own[1:] and len(w[0]) > 1 and w[0][0] == own[0]}
        person[name] = full.pop() if len(full) == 1 else own
    want = {}
    for name in mentions:
        same = [n for n in mentions if person[n] == person[name]]
        long = [n for n in same if words[n] and len(words[n][0]) > 1] or same
        want[name] = (min(long, key=lambda n: (-mentions[n], n)), mentions[name])
    found = unify_names(spark.createDataFrame([(n,) for n in names], "person string")).collect()
    assert {r["person"]: (r["common_name"], r["mentions"]) for r in found} == want and len(found) == len(want)
