"""Word phrases that occur together more often than their parts would by chance.

Phrases are counted in a suffix tree of words, cut off at the length of the longest phrase:
the suffix that starts at a word is that word and the few after it, and a phrase occurs as
often as there are suffixes (leaves) below it. The tree is too large for one machine, so it
is partitioned vertically:

1. Prefixes are counted, first of one word. A prefix with more suffixes than a task's memory
   takes is lengthened by a word and counted again.
2. All other prefixes are dealt into groups that fit the memory.
3. Each group's subtrees are built on their own, and phrases are read from leaf totals.

Suffixes travel packed: those of a portion of texts that begin with the same word are one
row, and equal ones among them are one entry with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recenzo.llm.tables import saved
from recenzo.llm.words import mix, portions

#: Suffixes that a task can hold as a tree.
BUDGET = 1_000_000
#: Groups are filled to this share, so that one large prefix more still fits.
FILLED = 0.25
#: Text whose suffixes are packed at once. Working arrays take about 100 times as much memory.
PORTION_BYTES = 2 << 20
#: Shares of a language's phrases that are ranked apart before the language as a whole.
SHARES = 32

_OUTSIDE, _INSIDE, _BREAK = 0, 1, 2
_KIND = np.full(256, _INSIDE, np.uint8)
_KIND[[9, 32]] = _OUTSIDE
_KIND[[*range(10, 14), *b".,;:!?"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(texts: pa.Array, languages: pa.Array, longest: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray], pa.Array]]:
    """For portions of texts: their different words, each word's language, the words from it on, and the languages.

    The words from a word on are places among the different words, up to ``longest`` of them;
    -1 stands behind the end of a piece.
    """
    languages = pc.fill_null(languages, "und").dictionary_encode()
    for start, _, data, offsets in portions(texts, PORTION_BYTES):
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == _INSIDE
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[inside[edges] & inside[edges + 1]]  # a text that ends in a word, before one that begins with one
        starts[edges] = ends[edges] = True
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
        places = np.r_[0, np.cumsum(end - begin)]
        letters = _LOWER[data[kind == _INSIDE]]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(places), pa.py_buffer(letters)])
        words = words.cast(pa.large_string()).dictionary_encode()
        word = words.indices.to_numpy()
        text = np.searchsorted(offsets, begin, "right") - 1
        breaks = np.searchsorted(np.flatnonzero(kind == _BREAK), begin) + text  # grows with every break and every text
        following = [word]
        for ahead in range(1, longest):
            same = np.zeros(len(word), bool)
            same[:-ahead] = breaks[ahead:] == breaks[:-ahead]
            following.append(np.where(same, np.roll(word, -ahead), -1))
        yield words.dictionary, languages.indices.to_numpy()[start + text], following, languages.dictionary


def _prefix_hashes(words: pa.Array, language: np.ndarray, following: list[np.ndarray], languages: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each suffix's prefixes, from one word to all. They only deal out work; phrases are compared as text."""

    def hashed(texts: pa.Array) -> np.ndarray:
        return np.array([*map(xxh64_intdigest, texts.to_pylist()), 1], np.uint64)

    value = mix(hashed(languages)[language])
    known = hashed(words)
    for word in following:
        value = mix(value * np.uint64(31) + known[word])
        yield value


def _within(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return np.isin(values, chosen) if len(chosen) else np.zeros(len(values), bool)


def _totals(columns: dict[str, np.ndarray]) -> pa.Table:
    """Equal rows as one, with their number ``n``."""
    table = pa.table(columns)
    return table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).rename_columns({"count_all": "n"})


def _spelled(texts: pa.Array, places: pa.ChunkedArray) -> pa.Array:
    """The texts at ``places``; null for -1."""
    places = places.combine_chunks()
    return texts.take(pc.if_else(pc.less(places, 0), None, places)).cast(pa.string())


def _count_prefixes(texts: DataFrame, depth: int, heavy: np.ndarray) -> DataFrame:
    """How often every prefix of ``depth`` words occurs whose shorter prefix is in ``heavy`` (of one word: all)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for words, language, following, languages in _words(b.column(1), b.column(0), depth):
                hashes = list(_prefix_hashes(words, language, following, languages))
                chosen = following[-1] >= 0
                if depth > 1:
                    chosen &= _within(hashes[-2], heavy)
                columns = {"lang": language, "prefix": hashes[-1].view(np.int64)} | {f"w{i}": w for i, w in enumerate(following)}
                table = _totals({c: v[chosen] for c, v in columns.items()})
                spelled = [_spelled(languages, table["lang"]), *[_spelled(words, table[n]) for n in names]]
                yield from pa.table([*spelled, table["prefix"], table["n"]], names=["lang", *names, "prefix", "n"]).to_batches()

    names = [f"w{i}" for i in range(depth)]
    rows = texts.mapInArrow(count, ", ".join(["lang string", *[f"{n} string" for n in names], "prefix long", "n long"]))
    return saved(rows.groupBy("lang", *names, "prefix").agg(F.sum("n").alias("n")), "prefix-counts")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, budget: int = BUDGET, text_column: str = "text", language_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    The first table has ``lang``, ``phrase`` (words joined by one space), ``words`` (their
    number) and ``a`` (occurrences), the second ``lang`` and ``n``.
    """
    texts = docs.select(F.col(language_column).cast("string"), text_column)
    heavy, counts = [], []
    for depth in range(1, longest):
        counts.append(_count_prefixes(texts, depth, heavy[-1] if heavy else np.zeros(0, np.uint64)))
        # No more prefixes are this large than the corpus has words, divided by the budget.
        large = counts[-1].filter(F.col("n") > budget).select("prefix").toArrow()["prefix"]
        heavy.append(np.sort(large.to_numpy().astype(np.int64).view(np.uint64)))
        if not len(heavy[-1]):
            break
    sizes = saved(counts[0].groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    groups = 1 + int((sizes.agg(F.sum("n")).first()[0] or 0) / (FILLED * budget))
    names = [f"w{i}" for i in range(longest)]

    packed = ["lang", "w0", "group", "root"]

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for words, language, following, languages in _words(b.column(1), b.column(0), longest):
                hashes = _prefix_hashes(words, language, following, languages)
                prefix, root = next(hashes), np.ones(len(language), np.int8)
                for large, longer in zip(heavy, hashes, strict=False):
                    lengthen = _within(prefix, large)
                    prefix, root = np.where(lengthen, longer, prefix), root + lengthen.astype(np.int8)
                group = (prefix % np.uint64(groups)).astype(np.int64)
                chosen = following[1] >= 0  # single words are counted already
                if not chosen.any():
                    continue
                columns = {"lang": language, "group": group, "root": root} | dict(zip(names, following, strict=True))
                table = _totals({c: v[chosen] for c, v in columns.items()}).sort_by([(c, "ascending") for c in (*packed, *names[1:])])
                new = np.zeros(len(table), bool)
                new[0] = True
                for key in (table[c].to_numpy() for c in packed):
                    new[1:] |= key[1:] != key[:-1]
                edges = np.r_[np.flatnonzero(new), len(table)]
                first = table.take(edges[:-1])
                after = pc.binary_join_element_wise(*[_spelled(words, table[n]) for n in names[1:]], " ", null_handling="skip")
                after, times = (pa.ListArray.from_arrays(pa.array(edges, pa.int32()), x) for x in (after, table["n"].combine_chunks().cast(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    [_spelled(languages, first["lang"]), _spelled(words, first["w0"]), *[first[c].combine_chunks() for c in packed[2:]], pc.binary_join(after, "\n"), times],
                    names=[*packed, "after", "times"])

    suffixes = texts.mapInArrow(find_suffixes, "lang string, w0 string, group long, root byte, after string, times array<int>")

    def read_tree(branches: pa.Table) -> pa.Table:
        after = pc.split_pattern(branches["after"].combine_chunks(), "\n")
        branch = pc.list_parent_indices(after)
        suffixes = pa.table({c: branches[c].take(branch) for c in ("lang", "w0", "root")} | {"after": after.flatten(), "n": branches["times"].combine_chunks().flatten()})
        leaves = suffixes.group_by(["lang", "w0", "root", "after"], use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        after = pc.split_pattern(leaves["after"].combine_chunks(), " ")
        begin, size, word = after.offsets.to_numpy()[:-1], after.value_lengths().to_numpy(), after.flatten()
        for at, name in enumerate(names[1:]):
            leaves = leaves.append_column(name, word.take(pa.array(begin + at, mask=size <= at)))
        found = []
        for length in range(longest, 1, -1):
            # Prefixes that were lengthened further have their leaves in several groups, and are counted already.
            below = leaves.filter(pc.and_(pc.is_valid(leaves[names[length - 1]]), pc.less_equal(leaves["root"], length)))
            nodes = below.group_by(["lang", *names[:length]], use_threads=False).aggregate([("n", "sum")])
            nodes = nodes.filter(pc.greater_equal(nodes["n_sum"], least))
            phrase = pc.binary_join_element_wise(*[nodes[n] for n in names[:length]], " ")
            found.append(pa.table({"lang": nodes["lang"], "phrase": phrase, "words": pa.array(np.full(len(nodes), length, np.int32)), "a": nodes["n_sum"]}))
        return pa.concat_tables(found)

    phrases = suffixes.groupBy("group").applyInArrow(read_tree, "lang string, phrase string, words int, a long")
    for depth, table in enumerate(counts, 1):
        lengthened = F.lit(True) if depth == 1 else F.col("n") > budget
        known = table.filter(lengthened & (F.col("n") >= least))
        phrases = phrases.union(known.select("lang", F.concat_ws(" ", *names[:depth]), F.lit(depth), "n"))
    return saved(phrases, "phrases"), sizes


def association(together: Column, first: Column, rest: Column) -> Column:
    """``1000000 * together^2 / (first * rest)``, rounded down; exact as far as products have 38 digits."""
    a, l, r = (c.cast("decimal(19,0)") for c in (together, first, rest))
    above = (F.lit(1_000_000).cast("decimal(7,0)") * a).cast("decimal(25,0)") * a
    return F.call_function("div", above.cast("decimal(38,0)"), (l * r).cast("decimal(38,0)"))


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, part_percent: int = 50, budget: int = BUDGET, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance would have it.

    Texts in lower case (A-Z) are cut into pieces at ``.,;:!?`` and line breaks, and those into
    words at spaces and tabs. A phrase has two to ``longest`` words of one piece and occurs at
    least ``least`` times. It is cut in two where the association of its parts is weakest:
    ``score`` is ``1000000 * a * a / (l * r)`` for ``a`` occurrences of the phrase, ``l`` of the
    first and ``r`` of the second part, rounded down. Phrases that lie in a longer one
    with at least ``part_percent`` % of their occurrences are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``; ties go to the more frequent phrase, then by the bytes of the text. Null languages count
    as ``und``; null and empty texts have no words; repeated rows count each.
    """
    phrases, sizes = count_phrases(docs, longest, least, budget, text_column, language_column)
    words = F.split("phrase", " ")
    several = phrases.filter("words > 1").withColumn("word", words)
    cuts = several.select("lang", "phrase", "words", "a", F.posexplode(F.expr("""transform(sequence(1, words - 1), k ->
        struct(array_join(slice(word, 1, k), ' ') AS first, array_join(slice(word, k + 1, words - k), ' ') AS rest))""")).alias("k", "cut")).select("*", "cut.*").drop("cut")
    first, rest = (phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array_distinct(F.expr("""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice(word, at, size), ' '))))"""))).alias("phrase")
    longer = several.filter("words > 2").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < part_percent * F.col("a")))

    # First the best of every share of a language, so that the last step reads as many rows at any size.
    best = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
