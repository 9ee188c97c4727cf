"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree gives a vector a string of 64 bits, the sides of random planes through
the rows' mean on which it lies, and keeps the strings sorted. A query first
descends each tree to the rows that share the longest prefix with its own string;
then all trees ascend together, one bit at a time, until enough rows share the
prefix. Those rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.vectors import Search, search_shards, usable

TREES = 64
#: Rows that the trees must hand over for a query, counted in each tree, as a multiple of a shard's rows.
VISITS = 0.6


def _forest(ids: np.ndarray, matrix: np.ndarray, k: int, trees: int, visits: float) -> Search:
    """Index distinct vectors, so that thousands of equal ones fill no query's candidates."""
    distinct, which = np.unique(matrix, axis=0, return_inverse=True)
    which = which.ravel()
    by_vector = np.lexsort((ids, which))
    first = np.searchsorted(which[by_vector], np.arange(len(distinct) + 1))
    mean, squares = distinct.mean(0), (distinct**2).sum(1)
    planes = np.random.default_rng(7).standard_normal((trees, matrix.shape[1], 64))
    weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)

    def strings(rows: np.ndarray, tree: int) -> np.ndarray:
        return ((rows - mean) @ planes[tree] > 0) @ weights

    orders, keys = [], []
    for tree in range(trees):
        own = strings(distinct, tree)
        orders.append(np.argsort(own))
        keys.append(own[orders[-1]])
    enough = max(4 * k, int(visits * len(distinct)))
    depth = min(63, 2 + int(len(distinct)).bit_length())
    low_bits = np.array([(1 << (64 - used)) - 1 for used in range(depth, 0, -1)], np.uint64)

    def search(queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        start = np.empty((trees, len(queries), depth), np.int64)
        stop = np.empty_like(start)
        for tree in range(trees):
            own = strings(queries, tree)[:, None]
            start[tree] = np.searchsorted(keys[tree], own & ~low_bits, "left")
            stop[tree] = np.searchsorted(keys[tree], own | low_bits, "right")
        handed = (stop - start).sum(0)
        for i, query in enumerate(queries):
            level = int(np.argmax(handed[i] >= enough)) if handed[i, -1] >= enough else None
            if level is None:
                near = np.arange(len(distinct))
            else:
                seen = np.zeros(len(distinct), bool)
                for tree in range(trees):
                    seen[orders[tree][start[tree, i, level] : stop[tree, i, level]]] = True
                near = np.flatnonzero(seen)
            if len(near) > k:  # all that are as near as the k-th, but for rounding
                rough = squares[near] - 2 * (distinct[near] @ query)
                slack = 16 * len(query) * np.finfo(float).eps * (squares[near].max() + query @ query)
                near = near[~(rough > np.partition(rough, k - 1)[k - 1] + slack)]
            distance = np.sqrt(((distinct[near] - query) ** 2).sum(1))
            rows = [by_vector[first[v] : min(first[v + 1], first[v] + k)] for v in near]
            yield ids[np.concatenate(rows)], np.repeat(distance, [len(r) for r in rows])

    return search


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = TREES,
    visits: float = VISITS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance, itself left out.

    Returns query_id, rank, vec_id, score (the distance). Zero vectors take no
    part; for the other odd rows see :mod:`recenzo.llm.vectors`. More ``visits``
    find more of the true neighbours and compare more rows.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    return search_shards(
        usable(vectors, id_column, vector_column).filter(nonzero),
        usable(queries, id_column, vector_column).filter(nonzero),
        lambda ids, matrix, n: _forest(ids, matrix, n, trees, visits),
        k,
        "double",
        largest_first=False,
    )
