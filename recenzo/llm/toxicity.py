"""Toxic texts, found by a linear classifier over character runs.

The features are the distinct runs of a few characters of a text, in lower case. Each is
scaled by its naive Bayes log-count ratio, the logarithm of how much commoner it is in
toxic than in clean texts, and a logistic regression weighs the scaled features. How many
characters a run has is chosen by cross-validation on the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import saved
from recenzo.llm.words import mix, portions

#: Characters of a run, to choose from.
RUNS = (3, 4, 5, 6, 7, 8)
#: Parts of the labelled texts; each is judged by what the others teach. Equal texts share a part.
FOLDS = 5
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
#: Labelled rows that the classifier is fitted on, at most; those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
#: Features that tell most about the label; only they carry weight.
KEPT_FEATURES = 1024
STEPS = 100
#: Bytes of texts whose runs are found at once; working arrays take some 60 times as much.
TEXT_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Classifier:
    """``weights`` of the features, already scaled, the ``bias``, and the characters of a ``run``."""

    weights: np.ndarray
    bias: float
    run: int


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is white space of ASCII."""
    folded = np.arange(0x110000, dtype=np.uint64)
    folded[:0x20000] = [ord(chr(i).lower()[0]) for i in range(0x20000)]  # no later letter has two cases
    folded[9:14] = 32
    return folded


def _features(data: np.ndarray, offsets: np.ndarray, run: int, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every distinct run of every text, or only of ``kept`` features."""
    raw = data.tobytes()
    texts = [raw[start:stop].decode("utf-8", "replace") for start, stop in pairwise(offsets.tolist())]
    codes = _folded()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    if len(codes) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = codes[: len(codes) - run + 1].copy()
    for i in range(1, run):
        runs *= _BASE
        runs += codes[i : len(codes) - run + 1 + i]
    found = (mix(runs) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    use = text[: len(runs)] == text[run - 1 :]
    if kept is not None:
        use &= kept[found]
    pairs = np.sort(text[: len(runs)][use] << FEATURE_BITS | found[use])
    pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
    return pairs >> FEATURE_BITS, pairs & (FEATURES - 1)


def _text_features(texts: pa.Array, run: int, kept: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For portions of texts: first row, row after the last, and text number and feature of their distinct runs."""
    for start, stop, data, offsets in portions(texts, TEXT_BYTES):
        yield start, stop, *_features(data, offsets, run, kept)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Classifier:
    """Fit on at most ``SAMPLE_ROWS`` labelled rows of ``docs``, with their whole texts.

    Null labels are left out; a row labelled twice is toxic if any label says so. Without both
    toxic and clean rows, every text gets the share of toxic labels as its score. Of the run
    lengths, the one whose classifiers judge the texts they have not seen best is taken.
    """
    sample = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .filter("id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
    part = (2 * F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + F.col("toxic")).cast("int").alias("part")
    learned = saved(texts.select("text", part), "toxicity-sample")
    rows = np.zeros(2 * FOLDS, np.int64)
    for part, count in learned.groupBy("part").count().collect():
        rows[part] = count
    clean, toxic = rows.reshape(FOLDS, 2).sum(0).tolist()
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2) if not toxic and not clean else toxic / (toxic + clean)
        return Classifier(np.zeros(FEATURES, np.float32), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))), RUNS[0])
    return min((_fit_runs(learned, rows, run) for run in RUNS), key=lambda fitted: fitted[0])[1]


def _fit_runs(learned: DataFrame, rows: np.ndarray, run: int) -> tuple[float, Classifier]:
    """The classifier over runs of ``run`` characters, after its mean loss on texts held out from learning.

    A ``part`` of ``learned`` is twice the fold, plus one for toxic texts; ``rows`` has their sizes.
    """
    names = [f"part_{i}" for i in range(2 * FOLDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2 * FOLDS, FEATURES), np.int32)
        for b in batches:
            parts = b.column(1).to_numpy()
            for start, stop, text, feature in _text_features(b.column(0), run):
                np.add.at(seen, (parts[start:stop][text], feature), 1)
        found = np.flatnonzero(seen.any(0)).astype(np.int32)
        for at in range(0, len(found), 1 << 16):
            some = found[at : at + (1 << 16)]
            yield pa.record_batch([some, *seen[:, some]], ["feature", *names])

    learns = np.repeat(~np.eye(FOLDS, FOLDS + 1, dtype=bool), 2, axis=0)  # the last column learns from all parts

    def tell(table: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of ``table`` that tell most, for any column of ``learns``, with their counts and ratios."""
        order = np.argsort(table["feature"].to_numpy())
        feature, seen = table["feature"].to_numpy()[order], np.stack([table[c].to_numpy()[order] for c in names])
        ratios = np.stack([_ratios(seen[some], rows[some]) for some in learns.T], axis=1)
        some = ratios.any(1)
        return feature[some], seen[:, some], ratios[some]

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            feature, seen, _ = tell(b)
            yield pa.record_batch([feature, *seen], ["feature", *names])

    schema = ", ".join(f"{c} int" for c in ["feature", *names])
    counts = learned.mapInArrow(count, schema).groupBy("feature").agg(*[F.sum(c).cast("int").alias(c) for c in names])
    feature, _, ratios = tell(counts.mapInArrow(thin, schema).toArrow())
    place = np.full(FEATURES, -1, np.int32)
    place[feature] = np.arange(len(feature))
    kept = place >= 0

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, stop, text, feature in _text_features(b.column(0), run, kept):
                first = np.searchsorted(text, np.arange(stop - start + 1)).astype(np.int32)
                yield pa.record_batch({"part": b.column(1).slice(start, stop - start), "features": pa.ListArray.from_arrays(first, feature.astype(np.int32))})

    texts = learned.mapInArrow(keep, "part int, features array<int>").toArrow()
    part, lists = texts["part"].to_numpy(), texts["features"].combine_chunks()
    has = np.zeros((len(part), len(feature)), np.float32)
    has[np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()), place[lists.flatten().to_numpy()]] = 1
    scaled, biases = _fit(has, part % 2, learns[part], ratios)
    fold = part // 2
    margins = (has @ scaled.astype(np.float32) + biases)[np.arange(len(part)), fold]
    weights = np.zeros(FEATURES, np.float32)
    weights[feature] = scaled[:, -1]
    return float(np.logaddexp(0, np.where(part % 2 == 1, -margins, margins)).mean()), Classifier(weights, float(biases[-1]), run)


def _ratios(seen: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-count ratios of the features that tell most, and 0 for the others; clean and toxic parts take turns."""
    clean, toxic = seen[::2].sum(0), seen[1::2].sum(0)
    ratio = np.log((toxic + 1) / (rows[1::2].sum() + 2)) - np.log((clean + 1) / (rows[::2].sum() + 2))
    told = np.abs(ratio) * np.sqrt(clean + toxic)
    return np.where(np.isin(np.arange(len(told)), np.argsort(-told, kind="stable")[:KEPT_FEATURES]) & (told > 0), ratio, 0)


def _fit(has: np.ndarray, toxic: np.ndarray, learns: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions by gradient steps whose sizes adapt to each weight: scaled weights and biases.

    Each column of ``learns`` says which texts one regression learns from, and that of ``ratios`` scales its features.
    """
    weights, squares = np.zeros(ratios.shape), np.full(ratios.shape, 1e-8)
    bias, bias_squares = np.zeros(ratios.shape[1]), np.full(ratios.shape[1], 1e-8)
    share = learns / np.maximum(learns.sum(0), 1)
    for _ in range(STEPS):
        margin = has @ (weights * ratios).astype(np.float32) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[:, None]) * share
        slope = has.T @ error.astype(np.float32) * ratios + 1e-5 * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
        bias_squares += error.sum(0) ** 2
        bias -= 0.5 * error.sum(0) / np.sqrt(bias_squares)
    return weights * ratios, bias


def score_toxicity(docs: DataFrame, classifier: Classifier, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, the chance (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without known features. A column of
    ``docs`` named ``score`` is replaced.
    """
    docs = docs.drop("score")
    weights, bias, run = classifier.weights, classifier.bias, classifier.run
    place = docs.columns.index(text_column)
    kept = weights != 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            margins = np.full(b.num_rows, bias)
            for start, stop, text, feature in _text_features(b.column(place), run, kept):
                margins[start:stop] += np.bincount(text, weights[feature], stop - start)
            yield b.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(margins, -700, 700)))))

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
