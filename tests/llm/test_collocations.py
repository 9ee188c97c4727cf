"""Collocations against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recenzo.llm.collocations import _prefix_hashes, _words, association, find_collocations


def plain_collocations(texts, longest, least, top):
    n, f = Counter(), Counter()
    for lang, text in texts:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in candidates.items():
        cuts = [(1_000_000 * a * a // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        text = " ".join(words)
        if not any(p[0] == lang and len(p) > len(words) + 1 and f" {text} " in f" {' '.join(p[1:])} " and 100 * b >= 50 * a for p, b in candidates.items()):
            found.append((lang, -score, -a, text.encode(), f[(lang, *words[:k])], f[(lang, *words[k:])], n[lang]))
    out = []
    for lang in n:
        for rank, row in enumerate(sorted(r for r in found if r[0] == lang)[:top], 1):
            out.append((lang, rank, row[3].decode(), -row[2], *row[4:], -row[1]))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = ["the", "The", "of", "new york city", "new york", "é\x1f", "ž", "a", "b", "c|", *[f"w{i}" for i in range(30)]]
    rows = []
    for _ in range(400):
        text = "".join(draw.choices(words, [20, 5, 10, 4, 3, 3, 3, 3, 3, 3, *[1] * 30])[0] + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(draw.randint(0, 80)))
        rows.append((draw.choice(["en", "en", "lv", None, "und"]), text))
    return rows + rows[:20] + [("en", None), ("en", ""), ("empty", " .,; "), ("lv", "a " * 5000), ("one", "word")]


@pytest.mark.parametrize(("longest", "top", "budget"), [(3, 2000, 10**6), (3, 25, 200), (3, 2000, 20), (4, 2000, 100)])
def test_collocations_equal_a_plain_count(spark, texts, longest, top, budget):
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string").withColumns({"n": F.lit("x"), "phrase": F.lit("y")}).repartition(4)
    got = find_collocations(docs, longest=longest, top=top, budget=budget)
    want = plain_collocations(texts, longest, 10, top)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_scores_are_exact_beyond_64_bits(spark):
    draw = random.Random(1)
    rows = [(a, a + draw.randrange(10**12), a + draw.randrange(10**13)) for a in (draw.randrange(1, 10**12) for _ in range(200))]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    got = table.select(association(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [x[0] for x in got] == [1_000_000 * a * a // (l * r) for a, l, r in rows]


def test_working_arrays_stay_small_however_many_texts_come_at_once():
    texts = pa.array(["some words of a text, and more. " * 500] * 1000)
    languages = pa.array(["en"] * len(texts))
    tracemalloc.start()
    try:
        found = sum(len(hashes) for portion in _words(texts, languages, 3) for hashes in _prefix_hashes(*portion))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 3 * 7 * 500 * len(texts)
    assert peak < 100 << 20


def test_an_empty_table_has_no_collocations(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
