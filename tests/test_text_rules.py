"""Edge cases of the text rules, run as Spark column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recenzo.functions import subfields as S
from recenzo.functions import text as T


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def check(spark, fn, cases):
    got = run(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_subfield_entries(spark):
    cases = [
        ("$$aOzola, Ieva,$$d1970-$$4aut", {"4": "aut", "a": "Ozola, Ieva,", "d": "1970-"}),
        ("$$4aut$$4trl", {"4": "trl"}),
        ("$$aX$$a  ", {"a": "X"}),
        ("$$aCena 5$ gab.$$bY", {"a": "Cena 5", "b": "Y"}),
        ("ievads$$AX$$$b Y ", {"b": "Y"}),
        ("$$aNA", {"a": "NA"}),
        ("NA", {}),
        (None, {}),
    ]
    got = run(spark, S.subfield_entries, [c[0] for c in cases])
    as_maps = [{e["code"]: e["value"] for e in (g or [])} for g in got]
    assert as_maps == [c[1] for c in cases]


def test_one_subfield(spark):
    check(
        spark,
        lambda c: S.subfield(c, "a"),
        [
            ("$$aX$$bY$$aZ", "Z"),
            ("$$aX$$a  ", "X"),
            ("$$a X Y\t", "X Y"),
            ("$$aX\nY", "X\nY"),
            ("$$bY", None),
            (None, None),
        ],
    )


def test_name_rule(spark):
    check(
        spark,
        T.swap_name_parts,
        [
            ("Smith, John", "John Smith"),
            ("Lukšo-Ražinska, Elizabete", "Elizabete Lukšo-Ražinska"),
            ("van der Berg, Jan", "Jan van der Berg"),
            ("O'Connor, Mary", "Mary O'Connor"),
            ("van der Berg, J.", "J. van der Berg"),
            ("Ozola, Ieva,", "Ieva Ozola"),
            ("Ozola, Ieva.", "Ieva. Ozola"),
            ("Ozola, Ieva, 1970-", "Ieva Ozola"),
            ("Rainis,", "Rainis,"),
            (" Rainis ", " Rainis "),
            ("A, , B", " A"),
            ("A,,B", "A,,B"),
            (",A,B", "B A"),
            ("", ""),
            (None, None),
        ],
    )


def test_person_column_rule_turns_empty_into_null(spark):
    check(spark, T.normalize_name, [("", None), ("Ozola, Ieva", "Ieva Ozola"), (None, None)])


def test_heading_periods(spark):
    check(
        spark,
        T.strip_periods,
        [("Teātra recenzijas.", "Teātra recenzijas"), ("J. Kalna muzejs. ", "J Kalna muzejs"), (".", ""), (None, None)],
    )


def test_title_tail(spark):
    check(spark, T.trim_title_tail, [("Sala : / ", "Sala"), ("Sala -", "Sala -"), (None, "")])


def test_directors(spark):
    check(
        spark,
        T.directors,
        [
            ('filma "Sala" (režisors Jānis Kalns)', "Jānis Kalns"),
            ("(režisore Ieva Ozola)", "Ieva Ozola"),
            ("(režisori Jānis Kalns,Ieva  Ozola, ,)", "Jānis Kalns, Ieva Ozola"),
            ("(REŽ. J. Kalns)", "J. Kalns"),
            ("(režisors un scenārists Ēriks Kalns)", "Ēriks Kalns"),
            ("(режиссёр Иван Петров)", "Иван Петров"),
            ("(rež. Jānis Kalns ; Dailes teātris)", "Jānis Kalns ; Dailes teātris"),
            ("(rež. van Berg)", "Berg"),
            ("(režisore nezināma)", "e nezināma"),
            ("(REŽISORE Ieva Ozola)", "E Ieva Ozola"),
            ("(režisors)", None),
            ("(režisors Jānis Kalns", None),
            ("(Latvija, režisors Jānis Kalns)", None),
            (None, None),
        ],
    )


def test_quoted_title(spark):
    check(
        spark,
        T.quoted_title,
        [
            ('izrāde " Sala " un "Upe"', "Sala"),
            ("izrāde “Sala”", None),
            ('izrāde " "', ""),
            ('"" un "Upe"', "un"),
            (None, None),
        ],
    )


NOTE = "Rec. par: {Ozola, Ieva.} Zaļā  sala : romāns / Ieva Ozola. Rīga : Bura, 2019"


def test_note_author(spark):
    check(spark, T.note_author, [(NOTE, "Ieva Ozola"), ("{Ozola, I.}", "I Ozola"), ("{...}", ""), ("{}", None)])


def test_note_title(spark):
    check(spark, T.note_title, [(NOTE, "Zaļā sala : romāns"), ("{A} / B", ""), ("{A}/ B", None), ("{A} Sala", None)])


def test_note_publisher(spark):
    check(
        spark,
        T.note_publisher,
        [
            (NOTE, "Bura"),
            ("Sala / A. Rīga : Bura ; Cēsis : Osta, 2019", "Bura ; Cēsis : Osta"),
            ("Sala / A. Rīga : , 2019", ""),
            ("Rīga : Bura, 2019", None),
        ],
    )


def test_colon_cuts(spark):
    check(
        spark,
        T.before_first_colon,
        [("Zaļā sala : romāns", "Zaļā sala"), (": romāns", ""), ("Sala /", "Sala /"), (None, None)],
    )
    check(
        spark,
        T.after_first_colon,
        [
            ("Rīga : Bura, 2019", "Bura"),
            ("Rīga : Bura ; Cēsis : Osta, 2019", "Bura ; Cēsis"),
            ("Bura, 2019", "Bura, 2019"),
            ("Rīga :", ""),
            (None, None),
        ],
    )


@pytest.mark.parametrize(
    "raw, year",
    [("2019", 2019), ("2019.0", 2019), (" 2019", 2019), ("20uu", None), ("NA", None), ("", None), (None, None)],
)
def test_year_parse(spark, raw, year):
    assert run(spark, T.parse_year, [raw]) == [year]


def test_missing_tokens(spark):
    values = ["", "NA", "N/A", "null", "nan", "None", "#N/A", "<NA>", "n/a", " NA", "x"]
    assert run(spark, T.null_tokens, values) == [None] * 9 + [" NA", "x"]
