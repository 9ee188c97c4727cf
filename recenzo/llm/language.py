"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. Three letters in a row are bound into
one vector by multiplying their vectors, each shifted by its place; the vectors of
all runs of a text are added up. A language's prototype is the sum over its texts,
and a text belongs to the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import batch
from recenzo.llm.words import mix

DIMENSIONS = 1024
UNKNOWN = "und"
PORTION_CHARS = 1 << 20
DENSE_RUNS = 1 << 22
#: Cells of a table of owners and runs that are filled at once, and run vectors that are built at once.
TABLE_CELLS = 1 << 23
VECTORS = 1 << 14
GAP = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a gap if it is none."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else GAP for i in range(0x110000)], np.uint32)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    bits = mix(letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64))
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _profiles(texts: list[str], owner: np.ndarray, owners: int) -> np.ndarray:
    """Sum of the run vectors of the texts of each owner; no run reaches into the next text."""
    joined = " " + " ".join(texts) + " "
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    text = np.r_[text[:1], text]
    keep = np.r_[True, (codes[1:] != GAP) | (codes[:-1] != GAP)]
    codes, text = codes[keep], text[keep]
    if len(codes) < 3:
        return np.zeros((owners, DIMENSIONS), np.float32)
    letters = np.flatnonzero(np.bincount(codes))
    place = np.zeros(letters[-1] + 1, np.int64)
    place[letters] = np.arange(len(letters))
    codes, n = place[codes], len(letters)
    whole = text[1:-1] == text[2:]
    runs, of = ((codes[:-2] * n + codes[1:-1]) * n + codes[2:])[whole], owner[text[1:-1][whole]]
    if n**3 <= DENSE_RUNS:
        distinct = np.flatnonzero(np.bincount(runs))
        place = np.zeros(n**3, np.int64)
        place[distinct] = np.arange(len(distinct))
        runs = place[runs]
    else:
        distinct, runs = np.unique(runs, return_inverse=True)
    last = _letter_vectors(letters)
    middle, first = np.roll(last, 1, 1), np.roll(last, 2, 1)

    def bind(some: np.ndarray) -> np.ndarray:
        return first[some // (n * n)] * middle[some // n % n] * last[some % n]

    total = np.zeros((owners, DIMENSIONS), np.float32)
    if owners * len(distinct) > 64 * len(runs):  # many short texts with few runs in common: add up the runs of each
        order = np.argsort(of, kind="stable")
        for at in range(0, len(order), VECTORS):
            some = order[at : at + VECTORS]
            change = np.flatnonzero(np.r_[True, of[some][1:] != of[some][:-1]])
            total[of[some][change]] += np.add.reduceat(bind(distinct[runs[some]]), change, axis=0, dtype=np.float32)
        return total
    step = min(VECTORS, max(1, TABLE_CELLS // owners))
    order = np.argsort(runs, kind="stable") if len(distinct) > step else None
    for at in range(0, len(distinct), step):
        some = distinct[at : at + step]
        which = slice(None) if order is None else order[slice(*np.searchsorted(runs, [at, at + len(some)], sorter=order))]
        counts = np.bincount(of[which] * len(some) + runs[which] - at, minlength=owners * len(some))
        total += counts.reshape(owners, -1).astype(np.float32) @ bind(some).astype(np.float32)
    return total


def _portions(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        if held and size + len(text or "") > PORTION_CHARS:
            yield start, held
            start, size, held = i, 0, []
        held.append(text or "")
        size += len(text or "")
    if held:
        yield start, held


def learn_prototypes(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language, from every row with a language; a few kilobytes each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            texts, languages = b.column(0).to_pylist(), b.column(1).to_pylist()
            for start, some in _portions(texts):
                names, owner = np.unique(np.array(languages[start : start + len(some)], object), return_inverse=True)
                for name, profile in zip(names, _profiles(some, owner, len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + profile.astype(np.float64)
        for name, profile in sums.items():
            yield pa.record_batch({"lang": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": profile})

    rows = labelled.select(text_column, lang_column).filter(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    sums = rows.mapInArrow(add, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():  # languages times dimensions
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if v.any()}


def identify_language(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Predict the language of every text after learning from the rows where ``learn_from`` holds.

    Returns the id, ``lang_pred`` and ``score`` (the cosine, 0 if negative). A text that is
    null or has no letters is ``und`` with score 0, as is every text if no row has a
    language to learn from. Repeated rows are predicted each.
    """
    prototypes = learn_prototypes(docs.filter(learn_from), text_column, lang_column)
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)
    schema = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, some in _portions(b.column(1).to_pylist()):
                profiles = _profiles(some, np.arange(len(some)), len(some))
                length = np.linalg.norm(profiles, axis=1)
                best, score = np.full(len(some), len(table)), np.zeros(len(some))
                if len(table):
                    cosines = profiles @ table.T / np.maximum(length, 1e-9)[:, None]
                    known = length > 0
                    best[known] = cosines.argmax(1)[known]
                    score[known] = np.clip(cosines.max(1), 0, 1)[known]
                yield batch(schema, b.column(0).slice(start, len(some)), names[best], score)

    ids = F.col(id_column).cast("long").alias("id")
    return docs.select(ids, text_column).mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_column)
