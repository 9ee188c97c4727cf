"""Periodic runs and token counts against plain readings of their rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from recenzo.llm import token_counts
from recenzo.llm.periodic_runs import collapse_runs
from recenzo.llm.queries import run_digests, tokenizer_file
from recenzo.llm.token_counts import count_tokens, split_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "a " * 3000, "ab " * 9 + "\x0b" + "ab " * 9, "x" * 30_000, "日本語 　 テキスト " * 20, "<s> </s> <unk> <0x0A> ▁ ▁▁a", "  two  spaces  ", "end "]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            size = end - start
            smaller = any(words[start : end - p] == words[start + p : end] for p in range(1, period)) if size >= 4 * period else True
            if size >= max(6, 4 * period) and not smaller:
                found.append((start, size, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = list(ODD)
    for i in range(250):
        words = [draw.choice("abc"[: 2 + i % 2]) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice("abcd") for _ in range(draw.randint(1, 30))]
            words += (unit * 9)[: len(unit) * draw.randint(3, 8) + draw.randrange(len(unit) + 1)] + words[:4]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, "a a a a a a")], "doc_id long, text string").withColumn("runs", F.lit("old")).coalesce(2)
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    seen = 0
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        seen += len(runs)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert [tuple(r) for r in rows[i]["runs"]] == runs and rows[i]["collapsed"] == kept
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{a},{b},{c}\n" for a, b, c in runs), kept)]
        assert tuple(digests[i]) == (i, len(runs), *best, exponent, *sha)
    assert seen > 300 and len(rows[None]["runs"]) == 1


def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    draw = random.Random(8)
    texts = [*ODD, *["".join(draw.choices(["a", "the", " ", "  ", "\n", "é", "<s>", "word", "▁"], k=draw.randint(0, 400))) for _ in range(200)]]
    texts.append(" ".join(draw.choices(["one", "two", " three"], k=60_000)))
    docs = spark.createDataFrame([*enumerate(texts), (None, "a"), (0, "b c")], "doc_id long, text string").withColumn("n_tokens", F.lit("old"))
    want = sorted((str(i), len((t or "").encode()), len(model.encode(t or ""))) for i, t in [*enumerate(texts), (None, "a"), (0, "b c")])
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()) == want
    for text in texts:
        parts = list(split_text(text or "", 7))
        assert " ".join(parts) == (text or "") and sum(len(model.encode(p)) for p in parts) == len(model.encode(text or ""))


def test_models_that_change_spaces_are_refused():
    class Plain:
        def normalize(self, text: str) -> str:
            return text

    with pytest.raises(ValueError, match="spaces"):
        token_counts._check(Plain())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(docs).count() == count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
