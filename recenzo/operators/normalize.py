"""Normalisation and extraction steps applied to the kept (review) rows.

Each step rewrites or adds columns with built-in expressions. The steps are
composed as column expressions in a name -> expression map (:class:`Env`)
and emitted as a single ``select``: analysis runs once, and whole-stage code
generation with subexpression elimination evaluates a value used by several
later steps only once per row. The map keeps the cleaning job's order: names
are reordered before they are gathered, the full title sees the title before
it is trimmed, and the institution alias sees the heading after its periods
are removed.

Expressions are built on first use, so a job that keeps a few columns (a
count by review type needs only the genre) builds only what those columns
depend on; planning the full table costs a few hundred calls into the JVM.

Every step also has a ``DataFrame -> DataFrame`` form for use on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenzo import config
from recenzo.functions import text as T


class Env(Mapping[str, Column]):
    """Column expressions by name, each built once, on first use.

    :meth:`with_columns` returns the environment after a step: the new
    entries are functions of the environment the step saw, and every other
    name refers back to it, so later steps read earlier results and shared
    expressions are built once.
    """

    def __init__(self, builders: dict[str, Callable[[], Column]]):
        self._builders = builders
        self._built: dict[str, Column] = {}

    def __getitem__(self, name: str) -> Column:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def with_columns(self, builders: Mapping[str, Callable[[Env], Column]]) -> Env:
        before = self
        merged: dict[str, Callable[[], Column]] = {name: (lambda name=name: before[name]) for name in self._builders}
        for name, build in builders.items():
            merged[name] = lambda build=build: build(before)
        return Env(merged)


def env_of(df: DataFrame) -> Env:
    """Map every column of ``df`` to itself."""
    return Env({c: (lambda c=c: F.col(c)) for c in df.columns})


def select_env(env: Env, names: Sequence[str] | None = None) -> list[Column]:
    """The named expressions (all, in order, by default) as output columns."""
    return [env[name].alias(name) for name in (names if names is not None else list(env))]


def apply_steps(df: DataFrame, *steps: Callable[[Env], Env], columns: Sequence[str] | None = None) -> DataFrame:
    """Run column steps over ``df`` and emit one ``select`` (of ``columns`` if given)."""
    env = env_of(df)
    for step in steps:
        env = step(env)
    return df.select(*select_env(env, columns))


def person_names_step(env: Env, columns: Sequence[str] = config.PERSON_NAME_COLUMNS) -> Env:
    """``Surname, Name`` becomes ``Name Surname``; ``''`` becomes null."""
    return env.with_columns({c: (lambda e, c=c: T.normalize_name(e[c])) for c in columns})


def persons_step(env: Env, columns: Sequence[str] = config.PERSON_NAME_COLUMNS) -> Env:
    """``visas_personas``: the names in tag order, nulls and empties left out, repeats kept."""
    def persons(e: Env) -> Column:
        names = F.array(*[e[c] for c in columns])
        return F.filter(names, lambda n: n.isNotNull() & (n != ""))

    return env.with_columns({"visas_personas": persons})


def full_title_step(env: Env) -> Env:
    """``raksta_nosaukums_245_ab``: title, one space, subtitle (never null)."""
    return env.with_columns(
        {"raksta_nosaukums_245_ab": lambda e: T.full_title(e["raksta_nosaukums_245_a"], e["raksta_nosaukums_245_b"])}
    )


def heading_periods_step(env: Env) -> Env:
    """Delete periods from the genre and institution headings, then strip."""
    return env.with_columns(
        {c: (lambda e, c=c: T.strip_periods(e[c])) for c in ("prieksmets_zanrs_655_a", "prieksmets_institucija_610_a")}
    )


def trim_title_step(env: Env) -> Env:
    """Trailing colons, spaces and slashes leave the title; null becomes ``''``."""
    return env.with_columns({"raksta_nosaukums_245_a": lambda e: T.trim_title_tail(e["raksta_nosaukums_245_a"])})


def institution_alias_step(env: Env, aliases: dict[str, str] = config.INSTITUTION_ALIASES) -> Env:
    """Replace short institution names by their full form (exact match)."""
    c = "prieksmets_institucija_610_a"
    return env.with_columns({c: lambda e: T.replace_exact(e[c], aliases)})


def directors_step(env: Env) -> Env:
    """``directors``: names from a director credit in the subtitle."""
    return env.with_columns({"directors": lambda e: T.directors(e["raksta_nosaukums_245_b"])})


def quoted_title_step(env: Env) -> Env:
    """``quoted_title``: first phrase in straight double quotes in the subtitle."""
    return env.with_columns({"quoted_title": lambda e: T.quoted_title(e["raksta_nosaukums_245_b"])})


def note_fields_step(env: Env) -> Env:
    """``note_author``, ``note_title``, ``note_publisher`` from the free-text book note."""
    note = "recenzetais_izdevums_500_a"
    return env.with_columns(
        {
            "note_author": lambda e: T.note_author(e[note]),
            "note_title": lambda e: T.note_title(e[note]),
            "note_publisher": lambda e: T.note_publisher(e[note]),
        }
    )


NORMALIZE_STEPS = (
    person_names_step,
    persons_step,
    full_title_step,
    heading_periods_step,
    trim_title_step,
    institution_alias_step,
    directors_step,
    quoted_title_step,
    note_fields_step,
)


def normalize_person_names(df: DataFrame) -> DataFrame:
    return apply_steps(df, person_names_step)


def collect_persons(df: DataFrame) -> DataFrame:
    """Names reordered, then gathered into ``visas_personas``."""
    return apply_steps(df, person_names_step, persons_step)


def build_full_title(df: DataFrame) -> DataFrame:
    return apply_steps(df, full_title_step)


def strip_heading_periods(df: DataFrame) -> DataFrame:
    return apply_steps(df, heading_periods_step)


def trim_title(df: DataFrame) -> DataFrame:
    return apply_steps(df, trim_title_step)


def alias_institution(df: DataFrame) -> DataFrame:
    """Periods removed from the heading, then the alias applied."""
    return apply_steps(df, heading_periods_step, institution_alias_step)


def extract_directors(df: DataFrame) -> DataFrame:
    return apply_steps(df, directors_step)


def extract_quoted_title(df: DataFrame) -> DataFrame:
    return apply_steps(df, quoted_title_step)


def extract_note_fields(df: DataFrame) -> DataFrame:
    return apply_steps(df, note_fields_step)


def normalize_review_rows(df: DataFrame) -> DataFrame:
    """All normalisation and extraction steps, in the cleaning job's order."""
    return apply_steps(df, *NORMALIZE_STEPS)
