"""Reading ``$$``-packed MARC subfields with built-in expressions.

A packed cell looks like ``$$aOzola, Ieva,$$d1970-$$4aut``: a marker ``$$``,
a one-character code (lower-case ASCII letter or digit) and a value that runs
to the next ``$`` (even a lone one). Values are stripped of white space,
blank values are skipped, text before the first marker is ignored, and a
repeated code keeps its last non-blank value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recenzo.functions.text import NON_WS_DOLLAR, WS, col_of, sql_name, sql_string

# A marker and its value with the surrounding white space left outside the
# value group; a blank value does not match at all, so it never wins.
SUBFIELD_PATTERN = r"\$\$([a-z0-9])" + WS + r"*(" + NON_WS_DOLLAR + r"(?:[^$]*" + NON_WS_DOLLAR + r")?)"
# Any marker, blank or not.
MARKER_PATTERN = r"\$\$([a-z0-9])"


def code_pattern(code: str) -> str:
    """Pattern for the non-blank values of one code."""
    if len(code) != 1 or not (code.isdigit() or "a" <= code <= "z"):
        raise ValueError(f"subfield code must be one lower-case ASCII letter or digit: {code!r}")
    return r"\$\$" + code + WS + r"*(" + NON_WS_DOLLAR + r"(?:[^$]*" + NON_WS_DOLLAR + r")?)"


def subfield(cell: Column | str, code: str) -> Column:
    """Last non-blank stripped value of ``code`` in a packed cell, else null.

    On a column name the expression is written as SQL text, one call into
    the JVM for each of the many subfields a working table extracts.
    """
    if isinstance(cell, str):
        return F.expr(f"try_element_at(regexp_extract_all({sql_name(cell)}, {sql_string(code_pattern(code))}, 1), -1)")
    values = F.regexp_extract_all(cell, F.lit(code_pattern(code)), 1)
    return F.try_element_at(values, F.lit(-1))


def subfield_codes(cell: Column | str) -> Column:
    """Codes of the non-blank values, in cell order, repeats kept."""
    return F.regexp_extract_all(col_of(cell), F.lit(SUBFIELD_PATTERN), 1)


def subfield_values(cell: Column | str) -> Column:
    """Non-blank values, aligned with :func:`subfield_codes`."""
    return F.regexp_extract_all(col_of(cell), F.lit(SUBFIELD_PATTERN), 2)


def subfield_entries(cell: Column | str) -> Column:
    """Array of ``struct(code, value)``, one per code, the last value winning.

    The codes are de-duplicated with ``array_distinct`` and each looks up its
    last position from the end, so no map with duplicate keys is ever built.
    """
    codes = subfield_codes(cell)
    values = subfield_values(cell)
    return F.transform(
        F.array_distinct(codes),
        lambda c: F.struct(
            c.alias("code"),
            F.element_at(values, -F.array_position(F.reverse(codes), c).cast("int")).alias("value"),
        ),
    )


def marker_codes(cell: Column | str) -> Column:
    """Codes of every marker in the cell, blank or not, repeats kept."""
    return F.regexp_extract_all(col_of(cell), F.lit(MARKER_PATTERN), 1)
