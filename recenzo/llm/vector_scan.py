"""Exact search for the largest inner products by scanning coarse approximations.

Each shard keeps, beside its vectors, the cell of every component on a grid of 256
cells. A scan of the cells bounds every row's score from above. The vectors are then
read in the order of their bounds until no unread row can reach the kth best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from recenzo.llm.vectors import Search, search_shards, usable

SCALE = 1024
CELLS = 256
FIRST_READ = 64


def _cells(ids: np.ndarray, matrix: np.ndarray, k: int) -> Search:
    whole = np.floor(matrix * SCALE).astype(np.int64)
    low = whole.min(0)
    width = (whole.max(0) - low) // CELLS + 1
    cells = ((whole - low) // width).astype(np.uint8)

    def search(queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        asked = np.floor(queries * SCALE).astype(np.int64)
        # A component lies between its cell's ends; its score is largest at the upper end, or the lower if the query's is negative.
        best_end = np.where(asked > 0, low + width - 1, low)
        bounds = (asked * width).astype(np.float32) @ cells.T.astype(np.float32)
        fixed = (asked * best_end).sum(1)
        slack = 1 + 1e-5 * (np.abs(asked * width).sum(1) * CELLS)  # what single precision may have lost
        for query, bound, more in zip(asked, bounds, fixed + slack, strict=True):
            bound = bound.astype(np.float64) + more
            order = np.argsort(-bound)
            read, size, scores = 0, max(FIRST_READ, k), np.zeros(0, np.int64)
            while read < len(order):
                scores = np.r_[scores, whole[order[read : read + size]] @ query]
                read, size = min(len(order), read + size), 2 * size
                if read < len(order) and len(scores) >= k and bound[order[read]] < np.partition(scores, -k)[-k]:
                    break
            yield ids[order[:read]], scores

    return search


def largest_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query, itself left out.

    A component ``x`` counts as floor(1024 * x), which must stay below 2^25 in size so
    that scores fit 64 bits. Returns query_id, rank, vec_id, score. For odd rows see
    :mod:`recenzo.llm.vectors`.
    """
    return search_shards(
        usable(vectors, id_column, vector_column),
        usable(queries, id_column, vector_column),
        _cells,
        k,
        "long",
        largest_first=True,
    )
