"""Encoding texts into pieces of a merge-type vocabulary, and back.

A merge-type encoder joins neighbouring pieces, best score first, until none fit. Its
result has a useful property: every prefix of a text has one last piece, and a sequence of
pieces is the encoder's own if every neighbouring pair in it is. So the encoder here goes
once along the text with an automaton that reports every piece ending at a place, notes for
each prefix the piece that is compatible with the last piece before it, and then
recovers the pieces from the end backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import batch
from recenzo.llm.word_cache import WordCache

SPACE = "▁"
PAIRS = 1_000_000
_OPEN = -1


class PieceEncoder:
    """Encodes like the model ``proto``, which must be of the merge type with byte pieces."""

    def __init__(self, proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        self.piece = {i: model.id_to_piece(i) for i in ids if i not in special}
        self.score = {p: model.get_score(i) for i, p in self.piece.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        letters = {c for p in self.score for c in p}
        if not all(map(model.is_byte, self.bytes)) or not letters <= self.score.keys():
            raise ValueError("the model lacks byte pieces or the letters of some pieces")
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("the model has pieces with spaces after letters")
        self.pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.piece.items():
            if self._merge(piece) == [piece]:  # others never come out of the encoder
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # No piece has a letter before a space, or a line break if the model has none: words can be encoded alone.
        line = "" if "\n" in letters else "\n"
        self.split = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + ("|\n+" if line else "")).findall
        self.words = WordCache(lambda word: np.array(self.encode_word(word), "<u4").tobytes())

    def _merge(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, pair: int) -> bool:
        """Whether the encoder leaves these two pieces as they are when they meet."""
        a, b = self.piece[pair >> 32], self.piece[pair & 0xFFFFFFFF]
        fit = self._merge(a + b) == [a, b]
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        self.pairs[pair] = fit
        return fit

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as the model writes them."""
        last, size, pairs = [_OPEN] * len(text), [1] * len(text), self.pairs
        for end, (piece, length) in self.automaton.iter(text):
            if last[end] != _OPEN:
                continue
            if length <= end and (left := last[end - length]) != _OPEN:
                pair = left << 32 | piece
                fit = pairs.get(pair)
                if not (self._fit(pair) if fit is None else fit):
                    continue
            last[end], size[end] = piece, length
        ids, end = [], len(text) - 1
        while end >= 0:
            if last[end] == _OPEN:  # a letter that the model does not know
                ids.extend(self.bytes[b] for b in reversed(text[end].encode()))
            else:
                ids.append(last[end])
            end -= size[end]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text with its begin and end ids, as little-endian 32-bit integers."""
        words = self.split(SPACE + text.replace(" ", SPACE)) if text else ()
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return begin + b"".join(map(self.words.__getitem__, words)) + end

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.model.decode([np.frombuffer(x, "<u4").tolist() for x in ids])


@lru_cache(maxsize=1)
def _encoder(proto: bytes) -> PieceEncoder:
    return PieceEncoder(proto)


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", decoded: bool = True) -> DataFrame:
    """All columns of ``docs``, with ``ids`` (little-endian 32-bit) and the text decoded from them.

    ``model_file`` is read on the driver. The model must leave texts as they are but for a
    space put before them. Null texts count as empty: begin and end id alone. ``decoded``
    False leaves the decoded text out. Columns of ``docs`` with these names are replaced.
    """
    proto = Path(model_file).read_bytes()
    docs = docs.drop("ids", "decoded")
    place = docs.columns.index(text_column)
    result = docs.withColumn("ids", F.lit(b""))
    result = result.withColumn("decoded", F.lit("")) if decoded else result

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(proto)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                some = b.slice(at, 500)
                ids = [encoder.encode(text or "") for text in some.column(place).to_pylist()]
                some = some.append_column("ids", pa.array(ids, pa.binary()))
                yield some.append_column("decoded", pa.array(encoder.decode(ids), pa.string())) if decoded else some

    return docs.mapInArrow(encode, result.schema)
