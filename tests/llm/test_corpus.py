"""Corpus operators against plain readings of their rules, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recenzo.llm import language, near_duplicates, passages, toxicity
from recenzo.llm.components import connect
from recenzo.llm.language import identify_language
from recenzo.llm.mixing import due_halves, exact_shares, mix_sources, schedule_period
from recenzo.llm.near_duplicates import link_near_duplicates
from recenzo.llm.passages import remove_repeats
from recenzo.llm.pieces import encode_pieces
from recenzo.llm.queries import tokenizer_file
from recenzo.llm.token_files import TextEncoder, canonical_codes, code_lengths, decode_table, pack, read_token_file, unpack, write_token_file
from recenzo.llm.toxicity import learn_toxicity, score_toxicity
from recenzo.llm.url_lists import judge_captures
from recenzo.llm.vector_forest import nearest_vectors
from recenzo.llm.vector_scan import largest_products

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "   \n\t", "one", "one two", "One  Two", "ÄB äb\x1f x", "a " * 3000, "日本語 　 テキスト", "<|endoftext|> </s>", "x" * 5000]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: random words, near copies, exact copies, a shared passage, and odd texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    docs = [" ".join(draw.choices(words, k=draw.randint(5, 200))) for _ in range(60)]
    for base in docs[:20]:
        edited = base.split()
        for _ in range(draw.randint(0, 6)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        docs += [" ".join(edited), f"{base}\n{passage} {draw.choice(words)}"]
    return list(enumerate([*docs, docs[3], docs[3].upper(), *ODD, *ODD])) + [(None, docs[0]), (7, docs[7])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("hash", F.lit("extra")).repartition(5)


def ngrams(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent", "common"), [(4, 85, near_duplicates.COMMON), (5, 80, 2)])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, size, percent, common):
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    sets = [ngrams(t, size) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    first = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    want = sorted((str(t[0]), len(s), None if t[0] is None else first[g]) for t, s, g in zip(texts, sets, group))
    got = link_near_duplicates(docs, size, percent).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == want


def test_many_alike_texts_need_few_links():
    sets = [np.arange(100, dtype=np.uint64) if i % 2 else np.arange(200, 300, dtype=np.uint64) for i in range(60)]
    every = np.ones(len(sets), bool)
    links = near_duplicates._links(sets, every, every, np.random.default_rng(2).permutation(60), 80)
    assert len(links) == 58  # a tree over each half
    reached = {0, 1}
    for _ in sets:
        reached |= {int(x) for a, b in links if {int(a), int(b)} & reached for x in (a, b)}
    assert reached == set(range(60)) and all(a % 2 == b % 2 for a, b in links)


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connect(links).collect()}
    assert roots == {i: 0 for i in range(1, 300)} | {501: 500}


@pytest.mark.parametrize(("window", "common"), [(10, 3), (50, passages.COMMON_WINDOWS)])
def test_repeated_passages_equal_plain_reading(docs, texts, monkeypatch, window, common):
    monkeypatch.setattr(passages, "COMMON_WINDOWS", common)
    first: dict[tuple[str, ...], int] = {}
    for i, text in texts:
        words = WORD.findall(text or "")
        for at in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[at : at + window])
                first[key] = min(first.get(key, i), i)
    want = []
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        want.append((str(i), len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    got = remove_repeats(docs, window).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in got) == sorted(want)
    assert got[0]["hash"] == "extra"


def test_token_file_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    write_token_file(docs, str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(read_token_file(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    place = 0
    for row, (i, text) in zip(rows, sorted(texts, key=lambda t: (-1 if t[0] is None else t[0], t[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, place, ids)
        place += len(ids)


def test_words_are_encoded_as_in_their_text():
    encoder = TextEncoder(Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    draw = random.Random(3)
    parts = [*"    \n\t\r\x85\u3000\x1caBéßʯǀʰ×ª²½7٣Ж語.,'_$|", "'s", "don't", "the", "<|endoftext|>", "\u0301", "\u200b", "😀"]
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_punctuation_does_not_make_a_new_word():
    encoder = TextEncoder(Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    text = "a first. second! third, first, fourth"
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode("a , . !")
    encoder.encode("a first, second. third!")
    encoder.tokenizer = None  # from here on only known words and the model can help
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_words_of_many_texts_are_encoded_once():
    encoder = TextEncoder(Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    learned, learn = [], encoder._learn
    encoder._learn = lambda words: (learned.extend(words), learn(words))
    texts = ["one two. One", None, "", "a two,\none", "7 <|endoftext|>"] * 50
    [(ids, bounds)] = encoder.encode_all(pa.array(texts))
    for text, start, stop in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[start:stop].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert sorted(learned) == sorted(["one", " two", ".", " One", "a", ",", "\n", "7 <|endoftext|>"])


def test_texts_side_by_side_are_encoded_as_alone():
    from tokenizers import Tokenizer, models, pre_tokenizers, trainers

    draw = random.Random(4)
    parts = [*"    \n\n\t\xa0aé×7٣語.'", "'s", "the", "<end>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(5000)]
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    # Its vocabulary has runs of white space, which must not be cut.
    tokenizer.train_from_iterator(texts, trainers.BpeTrainer(vocab_size=500, initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), special_tokens=["<end>"], show_progress=False))
    assert tokenizer.token_to_id("ĠĠ") and tokenizer.token_to_id("ĊĊ")
    [(ids, bounds)] = TextEncoder(tokenizer.to_str()).encode_all(pa.array(texts))
    for text, start, stop in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[start:stop].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_finding_character_runs_takes_little_memory():
    texts = pa.array([f"{i} some words of a text " * 40 for i in range(4000)])
    toxicity._folded()
    tracemalloc.start()
    rows = [(start, stop) for start, stop, _, _ in toxicity._text_features(texts, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows[0][0] == 0 and rows[-1][1] == len(texts) and all(a[1] == b[0] for a, b in zip(rows, rows[1:]))
    assert peak < 40 << 20


def test_codes_of_skewed_counts():
    counts = np.array([0, 1, 1, 2, 3, 5, *(1 << np.arange(3, 40))])
    lengths = code_lengths(counts)
    assert lengths.max() == 16 and lengths[0] == 0 and (0.5 ** lengths[1:]).sum() == 1
    ids = np.random.default_rng(1).integers(1, len(counts), 5000)
    assert (unpack(*pack(ids, canonical_codes(lengths), lengths), len(ids), decode_table(lengths)) == ids).all()


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        ids = model.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["decoded"] == model.decode(ids)


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors, many of them equal, with odd ones between."""
    values = np.random.default_rng(3).normal(size=(1500, 16)).round(3)
    values[200:900] = values[200]
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(2000 + 100 * i, v) for i, v in enumerate(odd)] + rows[:3], "vec_id long, embedding array<double>"), values


def test_vector_searches_against_all_rows(vectors):
    table, values = vectors
    asked = table.filter("vec_id % 100 = 0")
    whole = np.floor(values * 1024).astype(int)
    near, top = (sorted(f(table, asked).collect(), key=lambda r: (r["query_id"], r["rank"])) for f in (nearest_vectors, largest_products))
    hits = 0
    for at, q in enumerate(range(0, 1500, 100)):
        others = [i for i in range(1500) if i != q]
        scores = whole @ whole[q]
        best = sorted(others, key=lambda i: (-scores[i], i))[:10]
        assert [(r["vec_id"], r["score"]) for r in top[10 * at : 10 * at + 10]] == [(i, scores[i]) for i in best]
        distance = np.sqrt(((values - values[q]) ** 2).sum(1))
        hits += len({r["vec_id"] for r in near[10 * at : 10 * at + 10]} & set(sorted(others, key=lambda i: (distance[i], i))[:10]))
    assert len(near) == len(top) == 150 and hits >= 135


def test_equally_near_vectors_go_by_id(spark):
    # Every row is one step away from the query along an axis of its own; the zero vector takes no part.
    rows = [(i, [2.0 if j == i else 1.0 for j in range(400)]) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, [1.0] * 400), (401, [0.0] * 400)], "vec_id long, embedding array<double>")
    near = nearest_vectors(table, table.filter("vec_id >= 400"), visits=64.0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in near) == [(400, i + 1, i, 1.0) for i in range(10)]


def plain_profiles(texts: list[str]) -> np.ndarray:
    """Every run of three letters bound and added on its own."""
    total = np.zeros((len(texts), language.DIMENSIONS))
    for at, text in enumerate(texts):
        letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        for run in zip(letters, letters[1:], letters[2:]):
            first, middle, last = language._letter_vectors(np.array([ord(c) for c in run])).astype(int)
            total[at] += np.roll(first, 2) * np.roll(middle, 1) * last
    return total


def test_profiles_of_short_texts_in_many_letters():
    # Made-up texts: few letters in common, then many.
    draw = random.Random(6)
    wide = ["".join(draw.choices([chr(c) for c in range(0x4E00, 0x9000)], k=30)) for _ in range(150)]
    close = ["".join(draw.choices("abc d", k=60)) for _ in range(40)]
    for texts in (wide, close, [*close, "", "a", "12"]):
        assert (language._profiles(texts, np.arange(len(texts)), len(texts)) == plain_profiles(texts)).all()


def test_languages_and_toxicity_on_held_out_rows(spark):
    # Made-up languages of different letters, and a made-up insult.
    draw = random.Random(2)
    rows = []
    for i in range(600):
        lang, letters = draw.choice([("aa", "abcde"), ("bb", "cdefgh")])
        words = ["".join(draw.choices(letters, k=5)) for _ in range(40)]
        toxic = i % 3 == 0
        rows.append((i, " ".join([*words, "grobian" if toxic else "", *words[:5]]), lang, int(toxic)))
    rows += [(1000, None, "aa", 0), (1001, "12 !?", "bb", None), (1002, "", None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    found = {r["doc_id"]: r for r in identify_language(table, F.col("doc_id") % 4 != 2).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[:600]) and {found[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    scored = score_toxicity(table, learn_toxicity(table.drop("toxic"), table.filter("doc_id % 5 != 0").select("doc_id", "toxic"))).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored if r["doc_id"] < 600) and all(0 <= r["score"] <= 1 for r in scored)


def test_toxic_word_of_common_cyrillic_letter_runs(spark):
    # Made-up words of six letters, so that short runs are everywhere, and a made-up insult of the same letters.
    draw = random.Random(4)
    rows = []
    for i in range(800):
        words = ["".join(draw.choices("абвгде", k=7)) for _ in range(60)]
        if i % 4 == 0:
            words[draw.randrange(60)] = draw.choice(["бегадва", "БЕГАДВА"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = learn_toxicity(table.drop("toxic"), table.filter("doc_id % 5 != 0").select("doc_id", "toxic"))
    unseen = score_toxicity(table.filter("doc_id % 5 = 0"), classifier).collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in unseen) >= 0.95 * len(unseen)


def test_language_scores_do_not_depend_on_neighbours(spark):
    # Made-up texts of a few letters, read once in each order.
    rows = [(i, t, "aa" if i % 2 else "bb") for i, t in enumerate(["ab", "ca", "b", "abba cab", "", "12", "dac", "bad", "c", "dd a"])]
    found = []
    for some in (rows, rows[::-1]):
        table = spark.createDataFrame(some, "doc_id long, text string, lang string").coalesce(1)
        found.append({r["doc_id"]: (r["lang_pred"], round(r["score"], 4)) for r in identify_language(table, F.lit(True)).collect()})
    assert found[0] == found[1]


@pytest.mark.parametrize("weights", [[0.5, 0.3, 0.15, 0.05], [1 / 3, 0.3, 2**0.5, 0.007, 0.007], [1.0]])
def test_sources_keep_to_their_exact_weights_over_many_periods(weights):
    shares, period, held = exact_shares(weights), 200, [10**9] * len(weights)
    taken = [0] * len(weights)
    for at in range(100):
        start, end = due_halves(shares, at * period), due_halves(shares, (at + 1) * period)
        assert start == taken
        for turn, (source, half, release, deadline, place) in enumerate(schedule_period(start, end, held)):
            assert place == turn and release <= place < deadline and half == taken[source]
            taken[source] += 1
            # Two half blocks are a block.
            assert all(abs(n - share * (at * period + place + 1)) < 2 for n, share in zip(taken, shares))
    assert sum(taken) == 100 * period


def test_every_prefix_of_the_mix_is_fair(spark):
    table = spark.range(50000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('s', id % 5) END AS source")
    weights = {"hot": 0.3, None: 0.1, "s0": 0.2, "s1": 0.15, "s2": 0.15, "s3": 0.05, "s4": 0.05}
    for given in (weights, None, {"hot": 1.0, "s1": 1e-9}):
        mixed = mix_sources(table, given, block_rows=4).collect()
        assert sorted(r["doc_id"] for r in mixed) == list(range(50000)) and all(r["release"] <= r["place"] < r["deadline"] for r in mixed)
        if given is weights:
            left, taken, short = {s: sum(r["source"] == s for r in mixed) for s in weights}, dict.fromkeys(weights, 0), False
            for row in sorted(mixed, key=lambda r: r["place"]):
                if not short:  # until a source has run out
                    assert all(abs(taken[s] - 2 * w * row["place"]) < 4 + 2 for s, w in weights.items())
                taken[row["source"]] += 1
                short |= taken[row["source"]] == left[row["source"]]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame(
        [("bad.org", 10, "block"), ("bad.org", 20, "allow"), ("bad.org/x", 15, "block"), (None, 1, "block"), ("bad.org", 10, "allow")],
        "pattern string, day int, action string",
    ).select("pattern", F.timestamp_seconds("day").alias("listed_at"), "action")
    pages = [
        (1, "http://a.bad.org/", 9, True), (2, "http://A.bad.org:80/", 10, False), (3, "https://bad.org./x/y", 25, False),
        (4, "https://bad.org/xy", 25, True), (5, "http://notbad.org/", 12, True), (6, None, 12, True), (7, "http://bad.org", None, True),
    ]
    captures = spark.createDataFrame(pages + pages[:1], "page_id long, url string, day int, want boolean").select("page_id", "url", F.timestamp_seconds("day").alias("fetched_at"))
    got = {r["page_id"]: r["allowed"] for r in judge_captures(captures, entries).collect()}
    assert got == {i: want for i, _, _, want in pages}


def test_folders_of_url_lists_keep_their_case(spark):
    entries = spark.createDataFrame([("Example.org/News", "block")], "pattern string, action string").withColumn("listed_at", F.timestamp_seconds(F.lit(1)))
    urls = ["http://example.org/News/x", "http://EXAMPLE.org/News", "http://example.org/news/x"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("fetched_at", F.timestamp_seconds(F.lit(2)))
    assert {r["page_id"]: r["allowed"] for r in judge_captures(captures, entries).collect()} == {0: False, 1: False, 2: True}


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    write_token_file(docs, str(tmp_path / "empty"), tokenizer_file("byte_bpe_50k.json"))
    results = [
        link_near_duplicates(docs), remove_repeats(docs), read_token_file(spark, str(tmp_path / "empty")),
        encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")), nearest_vectors(vectors, vectors), largest_products(vectors, vectors),
        identify_language(docs, F.lit(True)), mix_sources(docs),
        score_toxicity(docs, learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
