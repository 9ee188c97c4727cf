"""Comparison helpers: rows as sortable, hashable tuples."""

from __future__ import annotations

import math


def _value(v):
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def as_tuples(rows, columns) -> list[tuple]:
    """Rows (dicts or Spark rows) as tuples of ``columns``, sorted with nulls first."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(_value(d[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is not None, str(x)) for x in t))


def spark_tuples(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return as_tuples(df.select(*columns).collect(), columns)
