"""Table operators on the packed catalogue fields.

The catalogue arrives wide: one column per MARC field whose cells pack
subfields. These operators drop unused fields, unpack subfields into rows or
columns, and build the working table every later step reads. All of them are
narrow (one output row per input row or cell) except the code discovery,
which is a partial-aggregated ``distinct`` over at most 17 x 36 keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions.subfields import (
    MARKER_PATTERN,
    marker_codes,
    subfield,
    subfield_codes,
    subfield_entries,
)
from recenzo.functions.text import NON_WS


def drop_unused_fields(df: DataFrame, names: Sequence[str] = config.DROPPED_FIELDS) -> DataFrame:
    """Remove the unused raw fields; absent names are ignored."""
    return df.drop(*names)


def present_packed_fields(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> list[str]:
    return [f for f in fields if f in df.columns]


def _packed_cells(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, packed field) with a non-null cell.

    ``stack`` unpivots inside the same stage, so no shuffle is added.
    """
    fields = present_packed_fields(df, fields)
    if not fields:
        return df.select(*keep, F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("cell")).limit(0)
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    cells = df.select(*keep, F.expr(f"stack({len(fields)}, {pairs}) AS (field, cell)"))
    return cells.filter(F.col("cell").isNotNull())


def parse_subfields(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> DataFrame:
    """One row per (record, field, code) with the code's last non-blank value."""
    cells = _packed_cells(df, fields, ["record_id"])
    entries = cells.select("record_id", "field", F.explode(subfield_entries("cell")).alias("e"))
    return entries.select("record_id", "field", F.col("e.code").alias("code"), F.col("e.value").alias("value"))


def discover_subfield_codes(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> DataFrame:
    """Distinct (field, code) pairs that carry a non-blank value somewhere."""
    cells = _packed_cells(df, fields, [])
    codes = cells.select("field", F.explode(F.array_distinct(subfield_codes("cell"))).alias("code"))
    return codes.distinct()


def _collect_codes(df: DataFrame, fields: Sequence[str]) -> dict[str, list[str]]:
    # The result has at most 17 x 36 rows, whatever the table size.
    found: dict[str, list[str]] = {}
    for row in discover_subfield_codes(df, fields).collect():
        found.setdefault(row["field"], []).append(row["code"])
    return {f: sorted(codes) for f, codes in found.items()}


def expand_subfields(df: DataFrame, field: str, prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_<code>`` for every code the field uses, keeping all columns.

    The column set depends on the data, so one small action finds the codes.
    """
    if field not in df.columns:
        raise ValueError(f"no packed field named {field!r}")
    prefix = prefix or field
    codes = _collect_codes(df, [field]).get(field, [])
    return df.select("*", *[subfield(field, c).alias(f"{prefix}_{c}") for c in codes])


def expand_catalog(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> DataFrame:
    """Expand every present packed field into a column per code found.

    All fields are examined in one scan; the expansion is one ``select``.
    """
    present = present_packed_fields(df, fields)
    codes = _collect_codes(df, present)
    new_cols = [subfield(f, c).alias(f"{f}_{c}") for f in present for c in codes.get(f, [])]
    return df.select("*", *new_cols)


def _label(name: str) -> str:
    return config.EXPORT_LABELS.get(name, name)


def pass_through_columns(columns: Sequence[str]) -> list[str]:
    """Columns that are neither packed nor dropped, ordered by export label."""
    skip = set(config.PACKED_FIELDS) | set(config.DROPPED_FIELDS)
    return sorted((c for c in columns if c not in skip), key=_label)


def analysis_subfield_columns(df: DataFrame, only: Collection[str] | None = None) -> list[Column]:
    """The 50 allow-listed subfields (or those in ``only``); a missing field gives a null column."""
    out = []
    present = set(df.columns)
    for field, code in config.ANALYSIS_SUBFIELDS:
        name = f"{field}_{code}"
        if only is not None and name not in only:
            continue
        if field in present:
            out.append(subfield(field, code).alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return out


def select_analysis_columns(
    df: DataFrame, keep_other_columns: bool = True, only: Collection[str] | None = None
) -> DataFrame:
    """The working table: 50 subfields, then the pass-through columns.

    ``df`` is the raw catalogue with missing-value markers already null.
    ``only`` keeps just those working columns, in working order.
    """
    for needed in ("autors_100", "prieksmets_zanrs_655"):
        if needed not in df.columns:
            raise ValueError(f"the catalogue has no {needed!r} column; screening needs it")
    others = pass_through_columns(df.columns) if keep_other_columns else []
    if only is not None:
        others = [c for c in others if c in only]
    return df.select(*analysis_subfield_columns(df, only), *others)


def working_order(raw_columns: Sequence[str]) -> list[str]:
    """Working table column names for a raw catalogue with these columns (no data read)."""
    return [*config.ANALYSIS_COLUMNS, *pass_through_columns(raw_columns)]


def raw_fields_of(working_columns: Collection[str], raw_columns: Sequence[str]) -> list[str]:
    """Raw catalogue columns the given working columns are read from, in table order."""
    fields = {f for f, c in config.ANALYSIS_SUBFIELDS if f"{f}_{c}" in working_columns}
    return [c for c in raw_columns if c in fields or c in working_columns]


def working_column_label(name: str) -> str:
    """Export label of a working column, e.g. ``PRIEKŠMETS - ŽANRS (655)_a``."""
    for field, code in config.ANALYSIS_SUBFIELDS:
        if name == f"{field}_{code}":
            return f"{_label(field)}_{code}"
    return _label(name)


def select_field_family(working: DataFrame, label: str) -> DataFrame:
    """``record_id`` and the working columns whose name or export label holds ``label``."""
    matches = [
        c for c in working.columns
        if c != "record_id" and (label in c or label in working_column_label(c))
    ]
    return working.select("record_id", *matches)


def subfield_code_profile(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> DataFrame:
    """Per (field, code): rows with the marker, with a value, with the marker repeated."""
    cells = _packed_cells(df, fields, [])
    per_cell = cells.select(
        "field",
        marker_codes("cell").alias("markers"),
        subfield_codes("cell").alias("valued"),
    )
    per_code = per_cell.select(
        "field",
        F.explode(
            F.transform(
                F.array_distinct("markers"),
                lambda c: F.struct(
                    c.alias("code"),
                    F.size(F.filter("markers", lambda m: m == c)).alias("times"),
                    F.array_contains("valued", c).alias("has_value"),
                ),
            )
        ).alias("m"),
    )
    return (
        per_code.groupBy("field", F.col("m.code").alias("code"))
        .agg(
            F.count(F.lit(1)).alias("rows_with_code"),
            F.count_if(F.col("m.has_value")).alias("rows_with_value"),
            F.count_if(F.col("m.times") > 1).alias("rows_repeated"),
        )
    )


def malformed_field_audit(df: DataFrame, fields: Sequence[str] = config.PACKED_FIELDS) -> DataFrame:
    """One row per (record, field, problem) for packed cells that break the format.

    ``leading_text``: non-white-space text before the first marker;
    ``lone_dollar``: a ``$`` that is not part of a marker;
    ``no_marker``: a non-null cell without any marker.
    """
    cells = _packed_cells(df, fields, ["record_id"])
    has_marker = F.col("cell").rlike(MARKER_PATTERN)
    before_first = F.regexp_extract(F.col("cell"), r"(?s)\A(.*?)\$\$[a-z0-9]", 1)
    leading = has_marker & before_first.rlike(NON_WS)
    lone = F.regexp_replace(F.col("cell"), MARKER_PATTERN, "").contains("$")
    problems = F.array_compact(
        F.array(
            F.when(leading, F.lit("leading_text")),
            F.when(lone, F.lit("lone_dollar")),
            F.when(~has_marker, F.lit("no_marker")),
        )
    )
    return cells.select("record_id", "field", F.explode(problems).alias("problem"))
