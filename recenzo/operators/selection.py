"""Picking a few rows or values out of a large table by counting, without sorting or shuffling it.

All operators count rows in a fixed number of bins first, which needs one row per bin and
task. The counts tell which bins hold the rows that are wanted, and only those are looked at
more closely.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from heapq import nlargest
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins that values are counted in at a time, and that rows are dealt into for a sample.
VALUE_BINS = 4096
ROW_BINS = 1 << 16


def value_at(df: DataFrame, column: str, place: int, bins: int = VALUE_BINS) -> tuple[bool, int | None]:
    """Whether a whole-number column has a value at ``place`` (from 0) in ascending order, and that value.

    Nulls come first. Each scan counts the values of the remaining range in ``bins`` bins of
    equal width and goes on with the one that holds the place: record numbers without wide gaps
    take two or three scans, and no column more than six.
    """
    value = F.col(column)
    n, nulls, low, high = df.agg(F.count(F.lit(1)), F.count_if(value.isNull()), F.min(value), F.max(value)).first()
    if not 0 <= place < n:
        return False, None
    if place < nulls:
        return True, None
    place -= nulls
    while low < high:
        width = (high - low) // bins + 1
        number = F.expr(f"(CAST(`{column}` AS DECIMAL(20, 0)) - ({low})) div {width}")
        counts = sorted(map(tuple, df.filter(value.between(low, high)).groupBy(number.alias("bin")).agg(F.count(F.lit(1))).collect()))
        for at, rows in counts:
            if place < rows:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            place -= rows
    return True, low


def sample_rows(df: DataFrame, size: int = 10, seed: int = 42, key: str = "record_id", bins: int = ROW_BINS) -> DataFrame:
    """A seeded sample of ``size`` rows without replacement, every row equally likely.

    Rows are dealt into ``bins`` bins by the column ``key`` and counted. Places are then drawn
    among all rows, and a second scan reads only the bins that hold one. Equal rows count as
    often as they occur but travel as one. The same seed and data give the same rows whatever
    the partitioning; a table with fewer rows is taken whole.
    """
    hashed = df.withColumn("__bin", F.pmod(F.xxhash64(key), F.lit(bins)))
    # One number for each bin, whatever the size of the table.
    counts = sorted(map(tuple, hashed.groupBy("__bin").agg(F.count(F.lit(1))).collect()))
    ends = list(accumulate(rows for _, rows in counts))
    places = random.Random(seed).sample(range(ends[-1] if ends else 0), min(size, ends[-1] if ends else 0))
    drawn: dict[int, list[int]] = {}
    for place in places:
        at = bisect_right(ends, place)
        drawn.setdefault(counts[at][0], []).append(place - (ends[at] - counts[at][1]))
    if not drawn:
        return df.limit(0)

    chosen = df.sparkSession.createDataFrame([(b, place) for b, at in drawn.items() for place in at], "__bin long, __place long")
    distinct = hashed.filter(F.col("__bin").isin(*drawn)).groupBy("__bin", F.xxhash64(*df.columns).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"), F.first(F.struct(*df.columns)).alias("__first"))
    before = F.sum("__copies").over(Window.partitionBy("__bin").orderBy("__row")) - F.col("__copies")
    numbered = distinct.withColumn("__before", before)
    # As many rows as the sample has.
    found = numbered.join(F.broadcast(chosen), "__bin").filter("__place >= __before AND __place < __before + __copies")
    return found.select("__first.*")


def most_frequent(values: DataFrame, k: int = 20, bins: int = VALUE_BINS) -> DataFrame:
    """The ``k`` commonest ``value`` of every ``field``, with their exact counts ``n`` and ``position``.

    Ties follow the value; nulls do not count. The values of a field are counted in bins first. Its
    ``k`` fullest bins are then counted value by value, and what the kth value there reaches rules
    out every bin with fewer rows. Only values of the other bins are shuffled. ``values`` is
    scanned three times, so it should be a narrow table; there must be few different fields.
    """
    binned = values.filter(F.col("value").isNotNull()).withColumn("bin", F.pmod(F.xxhash64("value"), F.lit(bins)))
    filled: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for field, at, rows in binned.groupBy("field", "bin").agg(F.count(F.lit(1))).collect():  # one number for each bin
        filled[field].append((rows, at))

    def ranked(chosen: dict[str, list[tuple[int, int]]]) -> DataFrame:
        wanted = F.lit(False)
        for field, some in chosen.items():
            wanted |= (F.col("field") == field) & F.expr(f"bin IN ({', '.join(str(at) for _, at in some)})")
        counts = binned.filter(wanted).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
        place = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), "value"))
        return counts.withColumn("position", place).filter(F.col("position") <= k)

    reached = {r["field"]: r["n"] for r in ranked({f: nlargest(k, b) for f, b in filled.items()}).collect() if r["position"] == k}
    return ranked({f: [(rows, at) for rows, at in b if rows >= reached.get(f, 0)] for f, b in filled.items()})
