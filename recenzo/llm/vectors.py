"""Nearest-vector searches over shards: each shard indexes its own rows and answers every query.

Rows are dealt into shards of bounded size by a hash of their id. A shard's rows
arrive first, an index is built from them, and the queries stream through it in
small blocks. Each shard returns its best rows for each query; the best of all
shards are the result. Only the stated queries are copied to every shard.

A vector that is null or empty, or has a null or non-finite component, takes no
part. Vectors of different lengths are not compared. Of rows that repeat an id,
the one with the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recenzo.llm.tables import batch

SHARD_ROWS = 1 << 16
QUERY_BLOCK = 64

Search = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors, in double precision, of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    )


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray, int], Search],
    k: int,
    score_type: str,
    largest_first: bool,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank, vec_id, score.

    ``build(ids, matrix, k)`` indexes one shard and returns a function that,
    for a matrix of queries, yields the ids and scores of at least the ``k``
    best rows it has for each. Ties go to the smaller id.
    """
    shards = -(-max(1, rows.count()) // shard_rows)
    length = F.size("vector").alias("length")
    stored = rows.select(length, F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "id", "vector")
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = once.select(length, F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), F.lit(1).alias("asks"), "id", "vector")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, parts, search = None, [], [], None
        for asks, here, found_ids, matrix in _runs(batches):
            if here != key:
                key, ids, parts, search = here, [], [], None
            if not asks:
                ids.append(found_ids)
                parts.append(matrix)
                continue
            if not parts and search is None:
                continue  # no row of this length in the shard
            if search is None:
                all_ids = np.concatenate(ids)
                first = np.r_[True, all_ids[1:] != all_ids[:-1]]
                search = build(all_ids[first], np.concatenate(parts)[first], k + 1)
                ids, parts = [], []
            for at in range(0, len(found_ids), QUERY_BLOCK):
                block = found_ids[at : at + QUERY_BLOCK]
                for query, (near, scores) in zip(block, search(matrix[at : at + QUERY_BLOCK]), strict=True):
                    near, scores = near[near != query], scores[near != query]
                    best = np.lexsort((near, -scores if largest_first else scores))[:k]
                    yield batch(schema, np.full(len(best), query), near[best], scores[best])

    found = (
        stored.union(asked)
        .repartition(shards, "length", "shard")
        .sortWithinPartitions("length", "shard", "asks", "id", "vector")
        .mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    )
    score = F.desc("score") if largest_first else F.asc("score")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple[int, int], np.ndarray, np.ndarray]]:
    """Stretches of rows of one shard and kind: whether they ask, the shard, their ids, their vectors."""
    for b in batches:
        length, shard, asks, ids = (b.column(i).to_numpy() for i in range(4))
        change = np.flatnonzero((np.diff(length) != 0) | (np.diff(shard) != 0) | (np.diff(asks) != 0)) + 1
        for start, stop in zip([0, *change], [*change, b.num_rows], strict=True):
            if stop > start:
                flat = b.column(4).slice(start, stop - start).flatten().to_numpy()
                yield bool(asks[start]), (length[start], shard[start]), ids[start:stop], flat.reshape(stop - start, -1)
