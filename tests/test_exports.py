"""Export files: the Spark CSV reading equals Python's csv module, file by file.

The model reads each body with ``csv.reader`` (``;`` separator, ``"`` quotes,
doubled quotes, line breaks inside quotes), maps header labels to column
names, and applies the missing-value rule; it is a brute-force statement of
what the JVM-side parser must return.
"""

from __future__ import annotations

import csv
import io
import os
import random
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recenzo import config
from recenzo.sources.export_text import _read_lines, read_export_path

from helpers import as_tuples

COLUMNS = (*config.CATALOG_COLUMNS, *config.CSV_EXTRA_COLUMNS)


def column_name(label: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFKD", label.lower()) if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]+", "_", folded).strip("_")


def parse_body(body: str) -> tuple[bool, list[str], list[list[str]]]:
    has_bom = body.startswith("﻿")
    text = body[1:] if has_bom else body
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"') if r]
    header = [column_name(h) for h in rows[0]] if rows else []
    return has_bom, header, rows[1:]


def model_records(files) -> list[dict]:
    out = []
    for f in files:
        _, header, rows = parse_body(f["body"])
        for cells in rows:
            rec = {"file_id": f["file_id"]}
            for name in COLUMNS:
                value = cells[header.index(name)] if name in header and header.index(name) < len(cells) else None
                if value in config.MISSING_TOKENS:
                    value = None
                if name == "record_id" and value is not None:
                    value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value.strip()) else None
                rec[name] = value
            out.append(rec)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def files(folder):
    return pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()


def big_export(draw: random.Random, rows: int) -> str:
    """A made-up export file with quotes, line breaks and separators in unlucky places."""
    parts = ["a", "$$aOzola, Ieva$$4aut", '""', ";", "\n", "\r\n", "NA", " x ", '"";""', '""\n""', "ā"]
    lines = ["record_id;AUTORS (100);PIEZĪMES (546);GADS (008)"]
    for i in range(rows):
        cells = [str(i)]
        for _ in range(draw.choice([0, 2, 3, 3, 3])):
            text = "".join(draw.choices(parts, k=draw.randint(0, 6)))
            plain = text.replace('""', "'").replace(";", ",").replace("\r", "").replace("\n", " ")
            cells.append(draw.choice([f'"{text}"', f'"{text}"tail"x', plain, f"{plain} " + 'in"ner', ""]))
        lines.append(";".join(cells) + draw.choice(["", "", "\r", "\n"]))
    return "\n".join(lines)


@pytest.mark.parametrize("ending", ["", "\n", '\n9;"never closed\n8;x;"'])
def test_large_files_are_read_in_stretches(spark, tmp_path, ending):
    draw = random.Random(len(ending))
    bodies = [big_export(draw, n) + ending for n in (3000, 40, 0)] + ["\ufeff\r\n\n" + big_export(draw, 5), ""]
    (tmp_path / "in").mkdir()
    for i, body in enumerate(bodies):
        (tmp_path / "in" / f"{i}.csv").write_text(body, encoding="utf-8", newline="")
    sizes = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1000"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        lines = _read_lines(spark, str(tmp_path / "in"))
        assert lines.select("file_path", "stretch").distinct().count() > 30
        got = read_export_path(spark, str(tmp_path / "in")).withColumn("file_id", F.regexp_extract("file_path", r"(\d+)\.csv", 1).cast("long"))
        rows = got.collect()
    finally:
        for name in sizes:
            spark.conf.unset(name)
    columns = ["file_id", *COLUMNS]
    assert as_tuples(rows, columns) == as_tuples(model_records([{"file_id": i, "body": b} for i, b in enumerate(bodies)]), columns)
