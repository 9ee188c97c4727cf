"""Reading ``;``-separated exports from disk, however large a single file is.

Spark reads a large text file in stretches, each by a task of its own. Where a stretch begins,
nobody knows whether a line break ends a record or lies in a quoted cell: that depends on
all quotes before it. But a line, and so any number of them, does only one of few things
to that question: for either answer at its start it has an answer at its end. So

1. every stretch is summed up as these two answers;
2. the summaries of a file are combined in order, which tells how each stretch begins;
3. the lines of a stretch are joined into records, and a record that a stretch leaves open is
   completed from the next ones.

Text is never shuffled but for these few records. The rows are those of reading each file from
its start with a CSV reader.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recenzo import config
from recenzo.sources.export_csv import BOM, column_places, header_names, record_cells
from recenzo.sources.storage import materialize

# A quoted cell's text up to its closing quote, whole cells with the ";" behind them, and a
# cell that the line leaves open.
_INSIDE = r'(?:[^"]++|"")*+'
_CELLS = rf'(?:(?:"{_INSIDE}"[^;]*+|(?!")[^;]*+);)*+'
_OPEN_CELL = rf'"{_INSIDE}\z'
#: Lines that end inside quotes if they begin outside, and if they begin inside.
OPENS = rf"\A{_CELLS}{_OPEN_CELL}"
STAYS_OPEN = rf'\A{_INSIDE}(?:\z|"[^;]*+;{_CELLS}{_OPEN_CELL})'

_STRETCH = ("file_path", "stretch")
_SUMMARY = pa.schema([("file_path", pa.string()), ("stretch", pa.int64()), ("opens", pa.bool_()), ("stays", pa.bool_()), ("header", pa.string())])
_PIECE = pa.schema([("file_path", pa.string()), ("stretch", pa.int64()), ("record", pa.string()), ("continues", pa.bool_()), ("unfinished", pa.bool_())])


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, stretch (its first byte), place in reading order and what they do to quotes."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("stretch"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    quoted = F.col("line").contains('"')
    return lines.select("*", (quoted & F.col("line").rlike(OPENS)).alias("opens"), (~quoted | F.col("line").rlike(STAYS_OPEN)).alias("stays"))


def states(opens: np.ndarray, stays: np.ndarray, begins_open: bool) -> np.ndarray:
    """Whether each line begins inside quotes, and at last whether the end of them all does."""
    flips = np.r_[0, np.cumsum(opens & ~stays)] & 1
    # The last line whose end does not depend on its beginning decides, and every flip since.
    fixed = np.r_[True, opens == stays]
    value = np.r_[begins_open, opens] ^ flips.astype(bool)
    return value[np.maximum.accumulate(np.where(fixed, np.arange(len(fixed)), 0))] ^ flips.astype(bool)


def _by_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Batches cut where a new stretch begins."""
    last = -1
    for b in batches:
        if not b.num_rows:
            continue
        place = np.r_[last, b.column("place").to_numpy()]
        if (np.diff(place) <= 0).any():
            raise RuntimeError("lines did not arrive in the order of their file")
        last = place[-1]
        stretch, file = b.column("stretch").to_numpy(), b.column("file_path").dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero(np.r_[True, (np.diff(stretch) != 0) | (np.diff(file) != 0), True])
        for begin, end in zip(edges, edges[1:], strict=False):
            some = b.slice(begin, end - begin)
            yield (some.column("file_path")[0].as_py(), int(stretch[begin])), some


def _flags(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(b.column(c).to_numpy(zero_copy_only=False) for c in ("opens", "stays"))


def _join_lines(lines: pa.Array, starts: np.ndarray) -> list[str]:
    """Records from the lines between neighbouring starts."""
    offsets = pa.array(np.r_[starts, len(lines)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n").to_pylist()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stretch: how it ends for either beginning, and the header if it is a file's first."""
    key, ends, header, complete = None, [False, True], None, False

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_SUMMARY.names, (*key, *ends, header if complete else None), strict=True))], schema=_SUMMARY)

    for now, b in _by_stretch(batches):
        if now != key:
            if key:
                yield row()
            key, ends, header, complete = now, [False, True], None, False
        flags = _flags(b)
        if now[1] == 0 and not complete:
            state = states(*flags, ends[0])
            for line, inside in zip(b.column("line"), state[1:].tolist(), strict=True):
                header = line.as_py() if header is None else f"{header}\n{line}"
                complete = not inside and header.strip("\r" + BOM) != ""
                if complete:
                    break
                header = header if inside else None
        ends = [bool(states(*flags, end)[-1]) for end in ends]
    if key:
        yield row()


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of every stretch but for headers; the first may continue an earlier stretch, the last be unfinished."""
    key, inside, held, continues, in_header = None, False, None, False, False

    def pieces(records: list[str], first_continues: bool, last_unfinished: bool) -> pa.RecordBatch:
        n = len(records)
        edge = [np.arange(n) == at if flag else np.zeros(n, bool) for at, flag in ((0, first_continues), (n - 1, last_unfinished))]
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.int64()), pa.array(records, pa.string()), *map(pa.array, edge)], schema=_PIECE)

    for now, b in _by_stretch(batches):
        if now != key:
            if held is not None and not in_header:
                yield pieces([held], continues, True)
            key, inside, held, in_header = now, b.column("inside")[0].as_py(), None, now[1] == 0
            continues = inside
        state = states(*_flags(b), inside)
        starts = np.flatnonzero(~state[:-1])
        records = _join_lines(b.column("line"), np.r_[0, starts[starts > 0]])
        if held is not None and state[0]:
            records[0] = f"{held}\n{records[0]}"
        inside, held = bool(state[-1]), records.pop() if state[-1] else None
        if in_header and (filled := [at for at, record in enumerate(records) if record.strip("\r" + BOM)]):
            records, in_header = records[filled[0] + 1 :], False
        if records and not in_header:
            yield pieces(records, continues, False)
            continues = False
    if held is not None and not in_header:
        yield pieces([held], continues, True)


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All data records of the files at ``path`` as text, and each file's header.

    The first table has ``file_path`` and ``record``, the second ``file_path`` and ``header``,
    null if it does not end in the file's first stretch. Empty lines are no records. A quote
    that is never closed takes the rest of its file into one record.
    """
    lines = _read_lines(spark, path)
    first_text = F.when(F.col("stretch") == 0, F.col("line")).alias("line")
    schema = "file_path string, stretch long, opens boolean, stays boolean, header string"
    summaries = lines.select(*_STRETCH, "place", first_text, "opens", "stays").mapInArrow(_summarise, schema)
    summaries = materialize(summaries)

    before = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    flips = F.pmod(F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(before), F.lit(0)), F.lit(2)).cast("int")
    decided = F.when(F.col("opens") == F.col("stays"), F.col("opens").cast("int").bitwiseXOR(F.col("flips")))
    begun = summaries.withColumn("flips", flips).withColumn("decided", decided)
    inside = F.coalesce(F.last("decided", ignorenulls=True).over(before), F.lit(0)).bitwiseXOR(F.col("flips")) == 1
    # At most one row per stretch that Spark reads, and few stretches begin inside quotes.
    open_stretches = F.broadcast(begun.select(*_STRETCH, inside.alias("inside")).filter("inside"))
    known = lines.join(open_stretches, list(_STRETCH), "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    pieces = known.mapInArrow(_assemble, "file_path string, stretch long, record string, continues boolean, unfinished boolean")

    whole = pieces.filter("NOT continues AND NOT unfinished").select("file_path", "record")
    order = Window.partitionBy("file_path").orderBy("stretch", F.desc("continues"))
    parts = pieces.filter("continues OR unfinished").withColumn("number", F.sum((~F.col("continues")).cast("int")).over(order))
    joined = parts.filter("number > 0").groupBy("file_path", "number").agg(F.array_sort(F.collect_list(F.struct("stretch", "record"))).alias("parts"))
    records = whole.union(joined.select("file_path", F.array_join("parts.record", "\n")))
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).filter("record != ''")
    header = F.regexp_replace("header", rf"\A{BOM}|\r\z", "").alias("header")
    return records, summaries.filter("stretch = 0").select("file_path", header)


def read_export_path(spark: SparkSession, path: str, columns: Sequence[str] = (*config.CATALOG_COLUMNS, *config.CSV_EXTRA_COLUMNS)) -> DataFrame:
    """Catalogue rows of all export files at ``path`` (a file, a folder or a pattern), with their ``file_path``.

    Cells are read as in :func:`recenzo.sources.export_csv.record_cells`. Fails if a header
    is longer than a stretch (``spark.sql.files.maxPartitionBytes``).
    """
    records, headers = read_records(spark, path)
    places = column_places(header_names(F.col("header")), columns)
    known = F.coalesce("places", F.raise_error(F.lit("an export file's header is longer than what one task reads")))
    files = materialize(headers.select("file_path", F.when(F.col("header").isNotNull(), places).alias("places")))
    return record_cells(records.join(files, "file_path").withColumn("places", known), ["file_path"], columns)
