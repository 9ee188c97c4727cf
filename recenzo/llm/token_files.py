"""Token ids of a corpus in compact files: Huffman-coded blocks that decode by themselves.

A token file is a folder with two Parquet tables. ``codes`` has the length of each id's
canonical Huffman code; lengths come from the counts over the whole corpus and are at most
16 bits. ``blocks`` has the coded ids: whole documents, in ascending order of their ids,
about a quarter of a million tokens to a block, and the bit offset of every 256th token.
From these offsets a reader decodes all stretches of a block side by side with one table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.llm.tables import batch, id_and_text, saved
from recenzo.llm.word_cache import LONGEST
from recenzo.llm.words import portions

END_ID = 0
KEPT_WORDS = 1_000_000
#: Bytes of texts that are encoded together.
ENCODED_BYTES = 8 << 20
LONGEST_CODE = 16
BLOCK_TOKENS = 1 << 18
CHECKPOINT_TOKENS = 256

#: Latin letters alone, perhaps behind a space.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
_PLAIN = re.compile(f" ?[{_LETTERS}]+")

_BYTES = np.arange(256)
_LETTER = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z"))
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
#: First bytes of two-byte characters that are all letters but for the signs of multiplication and division.
_LETTER_LEAD = (_BYTES >= 0xC3) & (_BYTES <= 0xC9) | (_BYTES == 0xD0)
#: First bytes of characters none of which is white space.
_NO_SPACE = _VISIBLE | (_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])

_ENCODED = "part int, doc_id long, start long, stop long, ids binary, counts binary"
_BLOCKS = "start long, doc_ids array<long>, lengths array<int>, offsets binary, bits binary"
_CODES = "id int, length int"


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where texts may be cut so that a byte-level tokenizer gives the parts the ids that they have in the whole.

    It always splits before a space that a visible character follows, between a letter and a
    mark or digit behind it, and around a single line break between visible characters.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) < 3:
        return cut
    at, visible, follows = data[1:-1], _VISIBLE[data], _NO_SPACE[data[2:]]
    cut[1:-2] = (at == 32) & follows
    line = np.flatnonzero((at == 10) & visible[:-2] & follows) + 1
    cut[line] = cut[line + 1] = True
    letter = _LETTER[data]
    mark = visible & ~letter
    letter[1:] |= (data[1:] >= 0x80) & _LETTER_LEAD[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:-1] |= letter[:-1] & mark[1:]
    return cut


class TextEncoder:
    """Encodes texts in small parts, each distinct part of many texts once, and keeps the ids of parts that it has met.

    Most parts are words of letters alone, which go straight to the tokenizer's model, many at once.
    Texts are encoded whole if they hold special tokens, or if the tokenizer is not a plain byte-level one.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        settings = json.loads(tokenizer)
        split = settings["pre_tokenizer"] or {}
        by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        self.by_parts = by_bytes and not settings["normalizer"]
        self.special = [t["content"].encode() for t in settings["added_tokens"]]
        if self.by_parts:
            letters = [c for c in map(chr, range(0x2B0)) if _PLAIN.fullmatch(c)]
            self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in [" ", "\n", *letters]}
            # No plain word has a line break, so its token tells where the next word begins.
            self.line = self.tokenizer.token_to_id(self.spelling[10])
            self.spelling[10] = f" {self.spelling[10]} "
        #: Ids take two bytes where the vocabulary allows it.
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new ``words``."""
        plain = [w for w in words if _PLAIN.fullmatch(w)] if self.by_parts else []
        for at in range(0, len(plain), 10_000):
            some = plain[at : at + 10_000]
            found = self.model.encode_batch_fast(["\n".join(some).translate(self.spelling)], add_special_tokens=False)[0]
            ids = np.array([*found.ids, self.line], self.kind)
            ends = np.flatnonzero(ids == self.line)
            raw, bounds = ids.tobytes(), zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)
            self.words.update(zip(some, [raw[i * ids.itemsize : j * ids.itemsize] for i, j in bounds], strict=True))
        for word in words:
            if word not in self.words:
                self.words[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bounds of the parts of all texts."""
        cut = _cuts(data) if self.by_parts else np.zeros(len(data) + 1, bool)
        last = offsets[1:][np.diff(offsets) > 0] - 1
        cut[last[data[last] <= 32]] = False  # what follows a text's last space is another text
        raw = data.tobytes()
        for token in self.special if self.by_parts else []:
            at = raw.find(token)
            while at >= 0:
                text = np.searchsorted(offsets, at, "right")
                cut[offsets[text - 1] : offsets[text]] = False
                at = raw.find(token, offsets[text])
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For portions of texts: the ids of all, and the bounds of each text's."""
        for _, _, data, offsets in portions(texts, ENCODED_BYTES):
            bounds = self._parts(data, offsets)
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
            parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
            words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            known = [*map(self.words.get, words)]
            new = [w for w, ids in zip(words, known, strict=True) if ids is None]
            self._learn(new)
            known = [self.words[w] if ids is None else ids for w, ids in zip(words, known, strict=True)]
            for word in new:
                if len(word) > LONGEST:
                    del self.words[word]
            size = np.fromiter(map(len, known), np.int64, len(known)) // self.kind.itemsize
            part = parts.indices.to_numpy()
            ends = np.r_[0, np.cumsum(size[part])]
            place = np.repeat((np.cumsum(size) - size)[part] - ends[:-1], size[part])
            place += np.arange(len(place))
            yield np.frombuffer(b"".join(known), self.kind)[place], ends[np.searchsorted(bounds, offsets)]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        return b"".join(ids.astype("<u4").tobytes() for ids, _ in self.encode_all(pa.array([text])))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, sorted by document id, each text followed by the end id.

    ``tokenizer_file`` is read on the driver. Returns the partition, the document's id, the
    tokens of the partition before it and up to its end, and its ids as little-endian
    integers of two or four bytes. Every so many documents, ``counts`` has how often each
    id, from 0 on, occurs in them; it is null in the other rows.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for b in batches:
            row = 0
            for ids, bounds in encoder.encode_all(b.column(1)):
                rows, raw, end = len(bounds) - 1, ids.tobytes(), np.array([END_ID], ids.dtype).tobytes()
                texts = [raw[i:j] + end for i, j in pairwise((ids.itemsize * bounds).tolist())]
                stops = start + bounds + np.arange(rows + 1)
                counts = np.bincount(ids, minlength=END_ID + 1)
                counts[END_ID] += rows
                counted = [*[None] * (rows - 1), counts.astype("<i8").tobytes()]
                yield batch(schema, np.full(rows, part), b.column(0).slice(row, rows), stops[:-1], stops[1:], texts, counted)
                row, start = row + rows, int(stops[-1])

    rows = id_and_text(docs, id_column, text_column)
    return rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, _ENCODED)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code length of each symbol with none over ``longest`` bits; 0 for symbols never seen.

    Coins of every size from one bit down are paired off and merged with those of the next
    size; a symbol's length is the number of sizes at which one of its coins is spent.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError("more symbols than codes")
    used = used[np.argsort(counts[used], kind="stable")]
    coins, pairs, own = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        both = np.r_[coins, pairs]
        order = np.argsort(both, kind="stable")
        own.append(order < len(coins))
        both = both[order]
        pairs = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    spent = 2 * len(used) - 2
    for is_coin in reversed(own):
        coins_spent = int(is_coin[:spent].sum())
        lengths[used[:coins_spent]] += 1
        spent = 2 * (spent - coins_spent)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: each follows from the one before it."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = 1 << (LONGEST_CODE - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (LONGEST_CODE - lengths[order])
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Coded bits of ``ids`` and the bit offset of every 256th."""
    size = lengths[ids]
    end = np.cumsum(size)
    offset = end - size
    code, word, free = codes[ids], offset >> 6, 64 - (offset & 63) - size
    words = np.zeros((int(end[-1]) >> 6) + 2, np.uint64)
    inside = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64), code >> np.maximum(-free, 0).astype(np.uint64))
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    words[word[first]] = np.bitwise_or.reduceat(inside, first)
    over = np.flatnonzero(free < 0)
    words[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8], offset[::CHECKPOINT_TOKENS].astype("<u4").tobytes()


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next 16 bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = 1 << (LONGEST_CODE - lengths[order])
    rest = (1 << LONGEST_CODE) - room.sum()
    pad = np.zeros(rest, np.int64)
    return np.r_[np.repeat(order, room), pad].astype("<u4"), np.r_[np.repeat(lengths[order], room), pad + 1]


def unpack(bits: bytes, offsets: bytes, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block, all stretches between offsets decoded side by side."""
    data = np.frombuffer(bits + bytes(2 * CHECKPOINT_TOKENS + 4), np.uint8).astype(np.uint32)
    next_bits = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    place = np.frombuffer(offsets, "<u4").astype(np.int64)
    ids = np.empty((CHECKPOINT_TOKENS, len(place)), "<u4")
    for step in range(CHECKPOINT_TOKENS):
        window = next_bits[place >> 3] >> (8 - (place & 7)).astype(np.uint32) & 0xFFFF
        ids[step] = table[0][window]
        place += table[1][window]
    return ids.T.ravel()[:count]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the token file ``path``, which must not exist.

    Null texts count as empty and have the end id alone. Null document ids come first.
    Repeated ids are kept, in the order of their texts.
    """
    encoded = saved(encode_documents(docs, tokenizer_file, id_column, text_column), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for b in batches:
            for counts in b.column(0).to_pylist():
                found = np.frombuffer(counts, "<i8").copy()
                longer, shorter = (found, total) if len(found) > len(total) else (total, found)
                longer[: len(shorter)] += shorter
                total = longer
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": seen.astype(np.int32), "n": total[seen]})

    counted = encoded.select("counts").filter("counts IS NOT NULL").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n")).toArrow()  # the vocabulary at most
    counts = np.zeros(int(max([0, *counted["id"].to_pylist()])) + 1, np.int64)
    counts[counted["id"].to_numpy()] = counted[1].to_numpy()
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    sizes = encoded.groupBy("part").agg(F.max("stop")).orderBy("part").collect()  # one row a partition
    before = dict(zip([r[0] for r in sizes], np.cumsum([0, *[r[1] for r in sizes]]).tolist(), strict=False))
    schema = pa.schema([("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("offsets", pa.binary()), ("bits", pa.binary())])

    def block(start: int, docs: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        bits, offsets = pack(np.concatenate(texts), codes, lengths)
        return batch(schema, [start], [docs], [[len(t) for t in texts]], [offsets], [bits])

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, follows, ids, texts, size = 0, -1, [], [], 0
        for b in batches:
            for part, doc, start, stop, text in zip(*(b.column(i).to_pylist() for i in range(5)), strict=True):
                size_of_id = len(text) // (stop - start)
                start += before[part]
                if texts and (size >= BLOCK_TOKENS or start != follows):
                    yield block(first, ids, texts)
                    ids, texts, size = [], [], 0
                if not texts:
                    first = start
                ids.append(doc)
                texts.append(np.frombuffer(text, f"<u{size_of_id}"))
                size += len(texts[-1])
                follows = start + len(texts[-1])
        if texts:
            yield block(first, ids, texts)

    used = np.flatnonzero(lengths)
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], _CODES).coalesce(1).write.parquet(f"{path}/codes")
    encoded.select("part", "doc_id", "start", "stop", "ids").mapInArrow(pack_blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start (tokens before it), ids (little-endian 32-bit)."""
    codes = spark.read.schema(_CODES).parquet(f"{path}/codes").collect()  # the vocabulary at most
    lengths = np.zeros(max([0, *[c["id"] for c in codes]]) + 1, np.int64)
    for c in codes:
        lengths[c["id"]] = c["length"]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for b in batches:
            for start, docs, sizes, offsets, bits in zip(*(b.column(i).to_pylist() for i in range(5)), strict=True):
                ends = np.cumsum(sizes)
                ids = unpack(bits, offsets, int(ends[-1]), table)
                yield batch(schema, docs, start + ends - sizes, [x.tobytes() for x in np.split(ids, ends[:-1])])

    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")
