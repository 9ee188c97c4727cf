"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's rows are cut into half blocks. Of a source with share ``w``, half block ``j`` is
released at place ``floor(j / w)`` and due before place ``ceil((j + 1) / w)``. At each place the
released one with the earliest deadline comes next.

Places are scheduled in periods, each in a task of its own. How many half blocks a source has in
a period follows from what its exact weight gives it up to the period's start and up to its end,
so nothing that is rounded adds up. At a period's start a source is less than half a block off its
due share, and within the period less than another half: never a whole block at any place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
#: Places of a period, at least.
PERIOD = 4096
#: A source that weighs less than this part of all counts as if it weighed as much.
LEAST_SHARE = Fraction(1, 1_000_000)
#: Sources whose weights the driver and every task can hold.
MOST_SOURCES = 100_000
#: Rows of one source that are numbered together in one task, on average.
BUCKET_ROWS = 5_000

_PLAN = pa.schema([("of", pa.int32()), ("half", pa.int64()), ("release", pa.int64()), ("deadline", pa.int64()), ("place", pa.int64())])


def exact_shares(weights: list[float]) -> list[Fraction]:
    """The weights as exact parts of one."""
    if any(not 0 < w < float("inf") for w in weights):
        raise ValueError("weights must be positive and finite")
    total = sum(map(Fraction, weights))
    raised = [max(Fraction(w), total * LEAST_SHARE) for w in weights]
    return [w / sum(raised) for w in raised]


def due_halves(shares: list[Fraction], places: int) -> list[int]:
    """Half blocks of each source in the first ``places`` places: whole numbers less than one from its exact part."""
    ends = [int(part * places) for part in accumulate(shares)]
    return [end - start for start, end in zip([0, *ends], ends)]


def schedule_period(taken: list[int], due: list[int], held: list[int]) -> list[tuple[int, int, int, int, int]]:
    """One period: source, number of its half block, release, deadline, place.

    A source goes from ``taken`` to ``due`` half blocks. Those from ``held`` on do not exist;
    their places may stay empty.
    """
    period = sum(due) - sum(taken)
    waiting = [(0, source, 0) for source, n in enumerate(taken) if n < min(due[source], held[source])]
    ready: list[tuple[int, int, int, int]] = []
    placed, place = [], 0
    while waiting or ready:
        if not ready:
            place = max(place, waiting[0][0])
        while waiting and waiting[0][0] <= place:
            release, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // (due[source] - taken[source])), source, j, release))
        deadline, source, j, release = heapq.heappop(ready)
        placed.append((source, taken[source] + j, release, deadline, place))
        place, j = place + 1, j + 1
        if taken[source] + j < min(due[source], held[source]):
            heapq.heappush(waiting, (j * period // (due[source] - taken[source]), source, j))
    return placed


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Give every row its place in the mix: the id, source, block, release, deadline and place.

    At every place, the rows taken from a source differ from its target weight's part by less
    than ``block_rows``, an even number, for as long as the source has rows. Rows of one half
    block share a place.

    Without ``weights`` a source weighs the square root of its rows, which lifts small
    sources. A source without a weight, and the null source, count like any other with the
    smallest weight given. When a source runs out its places stay empty, so the others keep
    their proportions; no row is dropped or repeated. Within a source the order is that of
    a hash of the id. More than ``MOST_SOURCES`` sources are an error: group the rare ones first.
    """
    if block_rows < 2 or block_rows % 2:
        raise ValueError("block_rows must be even")
    spark, half_rows = docs.sparkSession, block_rows // 2
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().limit(MOST_SOURCES + 1).collect()}
    if len(counts) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group the rare ones first")
    if weights is None:
        weights = {k: n**0.5 for k, n in counts.items()}
    least = min(weights.values(), default=1.0)
    sources = sorted(counts, key=lambda k: (k is not None, k))
    shares = exact_shares([weights.get(k, least) for k in sources])
    held = [-(-counts[k] // half_rows) for k in sources]

    buckets = -(-max([1, *counts.values()]) // BUCKET_ROWS)
    order = F.xxhash64("id")
    rows = rows.withColumn("bucket", F.pmod(F.shiftright(order, 20), F.lit(buckets)))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy("source", "bucket").agg(F.count("*").alias("rows")).select(F.col("source").alias("named"), F.col("bucket").alias("part"), before.alias("start"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("source", "bucket").orderBy(order, "id")) - 1)
    placed_rows = numbered.join(starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("bucket") == F.col("part"))).select(
        "id", "source", F.floor((F.col("start") + F.col("number")) / half_rows).alias("half_block")
    )

    # With a place or more for every source in a period, no source is ever due less than it has taken.
    period = max([PERIOD, *(-(-s.denominator // s.numerator) for s in shares)])
    periods = max([0, *(int((n + 1) / (s * period)) + 1 for n, s in zip(held, shares))])

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in b.column(0).to_pylist():
                found = schedule_period(due_halves(shares, at * period), due_halves(shares, (at + 1) * period), held)
                if found:
                    of, half, *times = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((of, half, *([t + at * period for t in c] for c in times)), _PLAN)], schema=_PLAN)

    plan = spark.range(periods).mapInArrow(schedule, "of int, half long, release long, deadline long, place long")
    names = spark.createDataFrame([*enumerate(sources)], "numbered int, name string")
    plan = plan.join(F.broadcast(names), F.col("of") == F.col("numbered"))  # at most MOST_SOURCES names
    # The plan grows with the rows, which Spark cannot know beforehand: it must not be broadcast.
    placed = placed_rows.join(plan.hint("merge"), F.col("source").eqNullSafe(F.col("name")) & (F.col("half_block") == F.col("half")))
    return placed.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), F.expr("half_block div 2").alias("block"), "release", "deadline", "place"
    )
