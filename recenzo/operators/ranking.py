"""Ordered positions and top-k without moving a table into one partition.

A window ``row_number()`` with no partition key sorts everything in one
task. Frequency tables can have as many rows as the catalogue has distinct
works or names, so :func:`add_position` numbers rows after a distributed
range sort instead: the sorted table is checkpointed once (fixing its
partitions), each partition's row count is taken, and a running offset per
partition (one row per partition, so its size is bounded by the partition
count and safe to broadcast) turns the row index inside each partition into
a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recenzo.sources.storage import materialize

_PID = "__pid"
_MID = "__mid"


def add_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must break every tie)."""
    ranked = materialize(
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    per_partition = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_partition.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row index within the partition in the lower 33 bits.
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = ranked.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("__offset") + local_index + 1).cast("int")
    )
    return out.drop(_PID, _MID, "__offset")
