"""Runs of words that repeat with a fixed period, such as a line pasted many times over.

A run of period q is a stretch in which words q apart are identical. Seen as a table of
words against earlier words, it is a diagonal: at lag q, match follows match. One pass over a
text's words extends the diagonals that are open and, where one ends, emits its run.

Common words have thousands of earlier occurrences, nearly all of them on diagonals that end
at once. A run of at least four periods leaves matches over three of them, so an occurrence
counts only if the next ``m`` words occur there too, for a width m between two and three
times the lag. Such a stretch cannot recur at less than its own period, which leaves one
earlier occurrence to look at: the nearest. Widths grow by half from one to the next, and
places whose narrower stretch occurs once in the text are not looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import filled
from recenzo.llm.words import Words, find_words, mix, portions, span_hashes

#: A run has so many words at least, and so many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _nearest(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For growing widths: the places whose next words occur earlier in their text, and the lag to the nearest such place."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    last = words.first[owner + 1]
    at, least = np.arange(len(words.hashes)), 1
    while True:
        width = max(LEAST_WORDS - 1, (LEAST_PERIODS - 1) * least)
        at = at[at + width <= last[at]]
        if not len(at):
            return
        key = span_hashes(words.hashes, at, at + width) ^ mix(owner[at].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        same = np.r_[False, key[order[1:]] == key[order[:-1]]]
        lag = np.zeros(len(at), np.int64)
        lag[order[same]] = at[order[same]] - at[order[np.flatnonzero(same) - 1]]
        hit = (lag >= least) & (lag <= width // 2)
        yield width, at[hit], lag[hit]
        repeated = lag > 0
        repeated[order[np.flatnonzero(same) - 1]] = True
        at, least = at[repeated], width // 2 + 1


def find_runs(words: Words) -> list[tuple[int, int, int]]:
    """All runs of the texts as first word, length and period, by first word, then period; words are counted over all texts."""
    runs = []
    for width, places, lags in _nearest(words):
        open_lag, begin, after = 0, 0, -1
        for place, lag in zip([*places.tolist(), -1], [*lags.tolist(), 0], strict=True):
            if lag != open_lag or place != after:  # the diagonal ended
                length = after - begin + width + open_lag - 1
                if open_lag and length >= max(LEAST_WORDS, LEAST_PERIODS * open_lag):
                    runs.append((begin - open_lag, length, open_lag))
                open_lag, begin = lag, place
            after = place + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with each text's ``runs`` and the text ``collapsed`` to one period of each.

    A run is the longest stretch of words with its smallest period that has at least six words
    and four periods; ``runs`` holds their first word (from 0), length and period in order.
    ``collapsed`` joins by one space the words that no run repeats: those past a run's first
    period go. Words are runs of characters other than ASCII white space. Null and empty texts
    have no runs and collapse to an empty text. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index(text_column)
    kind = "array<struct<start:long,length:long,period:long>>"
    result = docs.withColumns({"runs": F.lit(None).cast(kind), "collapsed": F.lit(None).cast("string")})

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filled(batches):
            for start, stop, data, offsets in portions(b.column(place)):
                words = find_words(data, offsets)
                runs = find_runs(words)
                owner = np.searchsorted(words.first, [run[0] for run in runs], "right") - 1
                edges = np.searchsorted(owner, np.arange(stop - start + 1))
                repeats = np.zeros(len(words.hashes) + 1, np.int64)
                for first, length, period in runs:
                    repeats[first + period] += 1
                    repeats[first + length] -= 1
                gone = np.cumsum(repeats) > 0
                texts = []
                for row in range(stop - start):
                    own = data[offsets[row] : offsets[row + 1]].tobytes().split()
                    if edges[row] < edges[row + 1]:
                        own = [w for w, repeated in zip(own, gone[words.first[row] :].tolist(), strict=False) if not repeated]
                    texts.append(b" ".join(own))
                table = np.array(runs, np.int64).reshape(-1, 3)
                table[:, 0] -= words.first[owner]
                found = pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(_RUN))
                some = b.slice(start, stop - start)
                some = some.append_column("runs", pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found))
                yield some.append_column("collapsed", pa.array(texts, pa.binary()).cast(pa.string()))

    return docs.mapInArrow(collapse, result.schema)
