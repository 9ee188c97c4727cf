"""Text rules as Spark column expressions.

Everything here builds built-in expressions (regular expressions, string and
array functions), so the work stays inside the JVM and whole-stage code
generation. White space means the 29 characters Python's ``str.strip`` and
``str.split`` treat as white space; Spark's own ``trim`` only removes spaces,
so the rules below use explicit patterns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from recenzo import config

# One white-space character in Python's sense (Unicode separators, the ASCII
# controls tab to carriage return, the four information separators and NEL).
WS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
# One character that is not white space.
NON_WS = r"[^\p{Z}\t-\r\x1c-\x1f\x85]"
# One character that is neither white space nor a dollar sign.
NON_WS_DOLLAR = r"[^$\p{Z}\t-\r\x1c-\x1f\x85]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal.

    Text with a backslash (regular expressions) is written as a raw literal,
    so it reads the same whatever the session's escaping setting.
    """
    if "'" not in value:
        return ("r'" if "\\" in value else "'") + value + "'"
    if "\\" in value:
        raise ValueError(f"cannot quote text holding both a quote and a backslash: {value!r}")
    return '"' + value + '"' if '"' not in value else "'" + value.replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def in_values(c: Column | str, values: Iterable[str]) -> Column:
    """``c IN (values)`` for a constant list; null when ``c`` is null.

    The list is written as SQL text, so building it costs one call into the
    JVM rather than one per value (``isin`` with 50 values costs 100 ms of
    planning). On a column name it is a plain ``IN``, which Catalyst turns
    into a hash-set lookup; on an expression it is ``array_contains`` over
    a literal array.
    """
    listed = ", ".join(sql_string(v) for v in values)
    if isinstance(c, str):
        return F.expr(f"{sql_name(c)} IN ({listed})")
    return F.array_contains(F.expr(f"array({listed})"), c)


def null_tokens(c: Column | str, tokens: Iterable[str] = config.MISSING_TOKENS) -> Column:
    """Null when the whole cell is a missing-value marker, else the cell."""
    if isinstance(c, str):
        listed = ", ".join(sql_string(v) for v in tokens)
        return F.expr(f"CASE WHEN NOT {sql_name(c)} IN ({listed}) THEN {sql_name(c)} END")
    return F.when(~in_values(c, tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col_of(c), rf"\A{WS}+|{WS}+\z", "")


def squeeze_ws(c: Column | str) -> Column:
    """Collapse every white-space run to one space, then trim."""
    return strip_ws(F.regexp_replace(col_of(c), rf"{WS}+", " "))


def grab(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of a group; null when there is no match.

    ``regexp_extract`` gives ``''`` on no match, so it is turned into null
    before any stripping (a group that must match at least one character is
    never empty on a real match).
    """
    return F.nullif(F.regexp_extract(col_of(c), pattern, group), F.lit(""))


# "Surname, Name" -> "Name Surname": the first two adjacent comma parts that
# are non-empty once the whole text is stripped are themselves stripped and
# swapped; other parts are dropped. The pattern matches the whole string only
# when the rule applies, so a failed match leaves the original text untouched.
NAME_SWAP_PATTERN = (
    r"(?s)\A" + WS + r"*+"
    r"(?:[^,]*+,)*?"            # skip whole parts until a usable pair starts
    r"(?=[^,])" + WS + r"*+"    # first part non-empty
    r"([^,]*?)" + WS + r"*+,"   # first part, stripped
    r"(?=[^,])" + WS + r"*+"    # second part non-empty ...
    r"(?!\z)"                   # ... and not only trailing white space
    r"([^,]*?)" + WS + r"*+"    # second part, stripped
    r"(?:,.*)?\z"
)


def swap_name_parts(c: Column | str) -> Column:
    """Apply the name rule; text without a usable comma pair is returned as is."""
    return F.regexp_replace(col_of(c), NAME_SWAP_PATTERN, "$2 $1")


def normalize_name(c: Column | str) -> Column:
    """Name rule as used on person columns: ``''`` becomes null first."""
    c = col_of(c)
    return F.when(c != "", swap_name_parts(c))


def strip_periods(c: Column | str) -> Column:
    """Delete every ``.``, then strip white space; null stays null."""
    return strip_ws(F.translate(col_of(c), ".", ""))


def trim_title_tail(c: Column | str) -> Column:
    """Null becomes ``''``; a trailing run of ``:``, space and ``/`` goes; then strip."""
    c = F.coalesce(col_of(c), F.lit(""))
    return strip_ws(F.regexp_replace(c, r"[: /]+\z", ""))


def full_title(a: Column | str, b: Column | str) -> Column:
    """Title, one space, subtitle; a null part counts as empty."""
    return F.concat(F.coalesce(col_of(a), F.lit("")), F.lit(" "), F.coalesce(col_of(b), F.lit("")))


def replace_exact(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others unchanged."""
    c = col_of(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


# A director credit: "(" then, in any case, a Latvian director word or
# "rež." or a Russian director word, and everything up to the first ")".
# Only the shortest Latvian stem "režisor"/"režisors" is consumed, so an
# ending such as "-e" or "-i" stays in the credit text.
DIRECTOR_CREDIT_PATTERN = (
    r"(?iu)\((?:rež(?:isors?|\.)|режисс[её]р(?:ом|ов|ям|ях|[аыуе])?)([^)]*)\)"
)
# From the first word that starts with an upper-case letter to the end.
FIRST_CAPITALISED_PATTERN = r"(?:^| )(\p{IsUppercase}.*)"


def directors(subtitle: Column | str) -> Column:
    """Director names from a credit in parentheses, joined by ``", "``; else null."""
    credit = squeeze_ws(F.regexp_extract(col_of(subtitle), DIRECTOR_CREDIT_PATTERN, 1))
    found = F.regexp_extract(credit, FIRST_CAPITALISED_PATTERN, 1)
    names = F.when(found != "", found).otherwise(credit)
    parts = F.filter(F.transform(F.split(names, ","), strip_ws), lambda p: p != "")
    # No credit and a credit without names both end as an empty join: null.
    return F.nullif(F.array_join(parts, ", "), F.lit(""))


QUOTED_TITLE_PATTERN = r'"([^"]+)"'


def quoted_title(subtitle: Column | str) -> Column:
    """First phrase in straight double quotes, stripped; ``''`` if only white space."""
    return strip_ws(grab(subtitle, QUOTED_TITLE_PATTERN))


NOTE_AUTHOR_PATTERN = r"\{([^}]+)\}"
NOTE_TITLE_PATTERN = r"\}([^/]+)/"
NOTE_PUBLISHER_PATTERN = r"/[^:]*:([^,]+)"


def note_author(note: Column | str) -> Column:
    """Name in braces: stripped, trailing periods removed, name rule applied."""
    inner = strip_ws(grab(note, NOTE_AUTHOR_PATTERN))
    return swap_name_parts(F.regexp_replace(inner, r"\.+\z", ""))


def note_title(note: Column | str) -> Column:
    """Text between the first usable ``}`` and the next ``/``, squeezed."""
    return squeeze_ws(grab(note, NOTE_TITLE_PATTERN))


def note_publisher(note: Column | str) -> Column:
    """After the first colon following a slash, up to a comma, squeezed."""
    return squeeze_ws(grab(note, NOTE_PUBLISHER_PATTERN))


def after_first_colon(c: Column | str) -> Column:
    """A value with a colon is cut to the text after it, up to a colon or comma."""
    c = col_of(c)
    return F.when(c.contains(":"), strip_ws(F.regexp_extract(c, r":([^:,]*)", 1))).otherwise(c)


def before_first_colon(c: Column | str) -> Column:
    """Text before the first colon, stripped; null stays null."""
    return strip_ws(F.substring_index(col_of(c), ":", 1))


# A year as analysis reads it: four digits, optionally followed by ".0".
YEAR_PATTERN = r"\A([0-9]{4})(?:\.0)?\z"


def parse_year(c: Column | str) -> Column:
    """Integer year of ``2019``, ``2019.0`` or `` 2019``; anything else null."""
    digits = F.regexp_extract(strip_ws(c), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))
