"""Counting the tokens of texts without keeping the tokens.

The vocabulary's own library encodes many texts at once; only their numbers of tokens leave
the task. Batches are cut by bytes, not by rows, so that each costs about the same memory and
time whatever the lengths of its texts. Long texts are split where no token can reach across,
which is before a space that follows a letter, and their parts go into different batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from recenzo.llm.tables import batch, filled

SPACE = "▁"
#: Characters in a part of a long text, at least, and in the texts that are encoded at once.
PART = 20_000
BATCH = 200_000


@lru_cache(maxsize=1)
def _model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def _check(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raise if texts can't be split before spaces: the parts would not add up to the whole."""
    if model.normalize("a  b ") != f"{SPACE}a{SPACE}{SPACE}b{SPACE}":
        raise ValueError("the model changes spaces beyond putting one before the text")
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces with spaces after letters")


def split_text(text: str, size: int = PART) -> Iterator[str]:
    """Parts of at least ``size`` characters whose tokens together are those of the text.

    Each part but the first lacks the space that it began with, since the model puts one before
    every text. A text without such spaces stays whole.
    """
    start, end = 0, size
    while 0 < (end := text.find(" ", end)) < len(text) - 1:
        if text[end - 1] in (" ", SPACE):  # the model takes its own mark for a space
            end += 1
            continue
        yield text[start:end]
        start, end = end + 1, end + size
    yield text[start:]


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    Begin and end ids do not count, and text that looks like a special token is plain text
    unless the model itself says otherwise. Null and empty texts have no tokens. Rows that
    repeat an id are counted each. ``model_file`` is read on the driver.
    """
    proto = Path(model_file).read_bytes()
    _check(_model(proto))
    chosen = docs.select(id_column, text_column).toDF("id", "text")
    result = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto)
        for b in filled(batches):
            tokens, rows, parts, held = np.zeros(b.num_rows, np.int64), [], [], 0

            def encode() -> None:
                np.add.at(tokens, rows, [len(ids) for ids in model.encode(parts, num_threads=1)])

            for row, text in enumerate(b.column(1)):
                for part in split_text(text.as_py() or ""):
                    if held + len(part) > BATCH and parts:
                        encode()
                        rows, parts, held = [], [], 0
                    rows.append(row)
                    parts.append(part)
                    held += len(part)
            encode()
            size = pc.fill_null(pc.binary_length(b.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), *batch(result, size, tokens).columns], names=["id", "n_bytes", "n_tokens"])

    schema = f"id {chosen.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return chosen.mapInArrow(count, schema).withColumnRenamed("id", id_column)
