"""Removing passages that earlier documents already have.

Every run of 50 words (a window) gets a Rabin-Karp hash. Spark counts the hashes; a window
whose hash also occurs in a document with a smaller id is repeated, and repeated windows
that overlap merge into the longest stretches to remove.

Most windows of a corpus occur once. So that they need not be shuffled, each window is first
stood for by its anchor, the smallest hash among its runs of 16 words. Equal windows have
equal anchors, and neighbouring windows mostly share theirs. Only windows whose anchor
occurs in two documents can repeat, and only these are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import batch, filled, saved
from recenzo.llm.words import Words, find_words, portions, span_hashes

WINDOW = 50
ANCHOR_WORDS = 16
#: Windows with the most places, whose first documents every task knows.
COMMON_WINDOWS = 10_000

_ANCHORS = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("id", pa.int64())])
_WINDOWS = pa.schema([("hash", pa.int64()), ("key", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("judged", pa.bool_())])


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and anchor of every window."""
    size = min(ANCHOR_WORDS, window)
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(words.hashes) - size + 1)
    least, span, reach = span_hashes(words.hashes, at, at + size), 1, window - size + 1
    while span < reach:  # least value of ever longer stretches, from two overlapping shorter ones
        step = min(span, reach - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    starts = words.windows(window)[0]
    return starts, least[starts].view(np.int64)


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space).

    A word goes if it lies in a window whose words also follow each other in a document with
    a smaller id. Windows are judged on the texts as given, so the document with the
    smallest id keeps its passage. Rows with the same id do not count as earlier than one
    another; rows with a null id lose nothing and take nothing from others. Null texts have no
    words. Columns of ``docs`` with the names of the result's are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    names = docs.columns
    id_at, text_at = names.index(id_column), names.index(text_column)
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    own_id, text = F.col(f"c{id_at}").cast("long").alias("id"), F.col(f"c{text_at}")
    keyed = plain.select(F.xxhash64(own_id, text).alias("key"), "*")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filled(batches):
            for start, _, data, offsets in portions(b.column(2)):
                words = find_words(data, offsets)
                at, anchors = _anchors(words, window)
                owner = np.searchsorted(words.first, at, "right") - 1
                change = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])][: len(at)])
                rows = pa.array(owner[change] + start)
                yield batch(_ANCHORS, anchors[change], b.column(0).take(rows), b.column(1).take(rows))

    anchors = saved(keyed.select("key", own_id, text).mapInArrow(find_anchors, "anchor long, key long, id long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    # Only windows whose anchor an earlier document has too are judged; the others just count as first places.
    marked = (
        anchors.join(saved(shared, "shared-anchors"), "anchor")
        .groupBy("key").agg(F.collect_set(F.struct("anchor", (F.col("first") < F.col("id")).alias("judged"))).alias("shared"))
    )

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filled(batches):
            lists = b.column("shared")
            first = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            anchor, judged = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            ids = b.column(f"c{id_at}").cast(pa.int64())
            for start, stop, data, offsets in portions(b.column(f"c{text_at}")):
                words = find_words(data, offsets)
                at, own = _anchors(words, window)
                hashes = words.windows(window)[1].view(np.int64)
                edges = np.searchsorted(at, words.first)
                for row in range(start, stop):
                    here = slice(edges[row - start], edges[row - start + 1])
                    known = slice(first[row], first[row + 1])
                    order = np.argsort(anchor[known])
                    found = np.minimum(np.searchsorted(anchor[known], own[here], sorter=order), len(order) - 1)
                    hit = anchor[known][order][found] == own[here]
                    n = int(hit.sum())
                    begin = (at[here][hit] - words.first[row - start]).astype(np.int32)
                    same = pa.array(np.full(n, row))
                    yield batch(_WINDOWS, hashes[here][hit], b.column("key").take(same), ids.take(same), begin, judged[known][order][found][hit])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the small batches of single texts into larger ones."""
        held, rows = [], 0
        for b in find_windows(batches):
            held.append(b)
            rows += b.num_rows
            if rows >= 100_000 or len(held) >= 2000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    windows = keyed.join(marked, "key").mapInArrow(gathered, "hash long, key long, id long, start int, judged boolean")
    repeats = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("places")).filter("first < last")
    earliest = saved(repeats.select("hash", "first", "places"), "repeated-windows")
    # The commonest windows meet their first document in place. In the join of the others their rows, which need
    # no partner any more, are spread by their texts, so that no task gets all places of one passage.
    common = earliest.orderBy(F.desc("places"), "hash").limit(COMMON_WINDOWS).select("hash", F.col("first").alias("known"))
    judged = windows.filter("judged").select("hash", "key", "id", "start").join(F.broadcast(common), "hash", "left")
    by = F.when(F.col("known").isNull(), F.struct("hash", F.lit(0).cast("long").alias("part"))).otherwise(F.struct(F.lit(0).cast("long").alias("hash"), F.xxhash64("key", "start").alias("part")))
    others = earliest.select(F.col("hash").alias("other"), F.lit(0).cast("long").alias("other_part"), "first")
    repeated = (
        judged.withColumn("by", by).join(others, (F.col("by.hash") == F.col("other")) & (F.col("by.part") == F.col("other_part")), "left")
        .filter(F.coalesce("known", "first") < F.col("id"))
        .groupBy("key").agg(F.collect_set("start").alias("starts"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, removed, kept = [], [], []
            for text, starts in zip(b.column(f"c{text_at}").cast(pa.large_binary()), b.column("starts"), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if starts.is_valid:
                    open_windows = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    open_windows[at] += 1
                    np.subtract.at(open_windows, at + window, 1)
                    words = [w for w, n in zip(words, np.cumsum(open_windows).tolist(), strict=False) if not n]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            result = b.drop_columns(["key", "starts"])
            result = result.append_column("n_words", pa.array(total, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))
            yield result.append_column("kept", pa.array(kept, pa.binary()).cast(pa.string()))

    result = plain.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept": F.lit("")})
    return keyed.join(repeated, "key", "left").mapInArrow(rebuild, result.schema).toDF(*names, "n_words", "n_removed", "kept")
