"""Tables shared by the corpus operators: saved intermediate results and unambiguous columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.sources.storage import new_output_dir

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs no more than the step it was working on.
    """
    path = new_output_dir(df.sparkSession, name)
    noted = _noted.get()
    if noted is not None:
        noted.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noting_tables() -> Iterator[list[str]]:
    """The paths of all tables that :func:`saved` writes in the meantime, in order."""
    token = _noted.set([])
    try:
        yield _noted.get()
    finally:
        _noted.reset(token)


def keep_last(spark: SparkSession, noted: list[str]) -> None:
    """Remove all noted tables but the last. Nothing may read them any more."""
    while len(noted) > 1:
        path = spark._jvm.org.apache.hadoop.fs.Path(noted.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id, as a long, and the text, under the names ``id`` and ``text``."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from one array per field of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema,
    )


def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that have rows."""
    return (b for b in batches if b.num_rows)
