"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two documents whose sets of n-grams are similar enough share several of their rarest
n-grams, so only documents that meet there are compared. The join adapts to the data: a
document whose plain prefix would bring many candidates takes a longer one, and must then
share as many more n-grams with a candidate before the two are compared.

1. N-grams are ordered by how common they are, counted over all texts in a fixed number of
   buckets. Texts with equal sets count once.
2. Prefix n-grams that occur in one set only are left out.
3. Each document is first compared with the hub of each of its prefix n-grams, the smallest
   document that has it. This links large groups of copies without making all their pairs.
4. Documents with the same main hub form a crowd. What is not linked yet in a crowd is
   compared with the whole crowd in blocks of bounded size, which return links only.
5. Where an n-gram is common, its documents outside the crowd that most of them are in visit that
   crowd: they are compared with it in blocks too, once for all the n-grams that lead there.
6. Candidates that are left are compared unless they are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recenzo.llm.components import connect
from recenzo.llm.tables import batch, filled, saved
from recenzo.llm.words import find_words, mix, portions, span_hashes

ORDER_BITS = 18
_BUCKET = np.uint64(64 - ORDER_BITS)
_IN_BUCKET = np.uint64((1 << (64 - ORDER_BITS)) - 1)
#: Longest extension of a prefix, and what comparing two sets costs in n-grams read.
MOST_MATCHES = 5
COMPARE_COST = 50
#: Size of one side of a block, on average, in n-grams, where a set counts for so many more
#: than it has, and distinct n-grams that are counted at once.
BLOCK_GRAMS = 250_000
SET_GRAMS = 250
COLUMNS = 4096
#: N-grams that more sets have are common. Up to here making pairs moves less than reading a crowd's texts again.
COMMON = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sets(texts: pa.Array, size: int, rank: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For portions of texts: first row, bounds of each text's set, and the distinct n-grams.

    N-grams of a text are in ascending order. With ``rank``, a new number for each bucket
    takes the place of the old one in their highest bits, so that they go from rare to common.
    """
    for start, _, first, grams in _grams(texts, size):
        if rank is not None:
            grams = (rank[grams >> _BUCKET] << _BUCKET) | (grams & _IN_BUCKET)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            grams[begin:end].sort()
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        new[first[:-1][np.diff(first) > 0]] = True
        yield start, np.r_[0, np.cumsum(new)][first], grams[new]


def _grams(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For portions of texts: first row, row after the last, bounds of each text's n-grams, and their hashes.

    A text with fewer than ``size`` words has all its words as its only n-gram.
    """
    for start, stop, data, offsets in portions(texts):
        words = find_words(_LOWER[data], offsets)
        count = np.diff(words.first)
        count = np.maximum(count - size + 1, np.minimum(count, 1))
        first = np.r_[0, np.cumsum(count)]
        begin = np.repeat(words.first[:-1] - first[:-1], count) + np.arange(first[-1])
        end = np.minimum(begin + size, np.repeat(words.first[1:], count))
        yield start, stop, first, span_hashes(words.hashes, begin, end)


def _rarest_first(texts: DataFrame, size: int) -> np.ndarray:
    """The rank of each bucket of n-grams by how often its n-grams occur in all texts: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for b in filled(batches):
            for *_, grams in _grams(b.column(0), size):
                np.add.at(total, grams >> _BUCKET, 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen.astype(np.int32), "n": total[seen]})

    counted = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    common = np.zeros(1 << ORDER_BITS, np.int64)
    common[counted["bucket"].to_numpy()] = counted[1].to_numpy()
    rank = np.empty(1 << ORDER_BITS, np.uint64)
    rank[np.argsort(common, kind="stable")] = np.arange(1 << ORDER_BITS, dtype=np.uint64)
    return rank


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by sets of ``size``-word n-grams that are at least ``percent`` % alike.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    Returns one row per row of ``docs``: the id, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id that links lead to, itself included. Texts that are
    null or have no words are linked with nothing. A null id is nobody's component id; rows
    that repeat an id are compared each by its own text.
    """
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    keyed = keyed.select(F.xxhash64("id", "text").alias("key"), "id", "text")
    rank = _rarest_first(keyed.select("text"), size)
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("same", pa.int64()), ("n", pa.int64()), ("prefix", pa.list_(pa.int64()))])

    def find_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in filled(batches):
            for start, bounds, grams in _sets(b.column(2), size, rank):
                n = np.diff(bounds)
                sums = np.r_[np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64)]
                same = mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)).view(np.int64)
                length = np.where(n > 0, np.minimum(n, n + (-percent * n // 100) + MOST_MATCHES), 0)
                for i, value in enumerate(same.tolist()):  # equal sets of a task need one prefix
                    if value in seen:
                        length[i] = 0
                    seen.add(value)
                ends = np.cumsum(length)
                take = np.repeat(bounds[:-1] - (ends - length), length) + np.arange(ends[-1])
                lists = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), grams[take].view(np.int64))
                yield batch(schema, b.column(0).slice(start, len(n)), b.column(1).slice(start, len(n)), same, n, lists)

    sets = saved(keyed.mapInArrow(find_prefixes, "key long, id long, same long, n long, prefix array<long>"), "ngram-prefixes")
    hits = _shared_prefixes(sets, percent)
    # Only texts that share a prefix n-gram with another may have to be compared.
    compared = hits.select("same").distinct()
    chosen = sets.filter("n > 0").groupBy("same").agg(F.min("key").alias("key")).join(compared, "same")
    texts = saved(keyed.select("key", "text").join(chosen, "key").select("same", "text"), "compared-texts")

    to_hub = hits.filter("hub != same").groupBy("same", F.col("hub").alias("other")).agg(
        F.count("*").alias("shared"), F.first("matches").alias("matches"), F.first("n").alias("n"), F.first("hub_n").alias("other_n"))
    tried = saved(_alike(to_hub.filter("shared >= matches"), percent).select(F.col("same").alias("a"), F.col("other").alias("b")), "hub-pairs")
    links = saved(_compare(tried, texts, size, percent), "hub-links")
    crowds = saved(hits.groupBy("same", "n", "hub").agg(F.count("*").alias("shared"))
                   .groupBy("same", "n").agg(F.max_by("hub", "shared").alias("crowd")), "crowds")
    links = saved(links.union(_compare_crowds(crowds, connect(links), texts, size, percent)), "crowd-links")
    roots = connect(links)
    met = _open_matches(hits.join(crowds.drop("n"), "same"), roots)
    links = saved(links.union(_compare_visits(met, crowds, roots, texts, size, percent)), "visit-links")
    rest = _unlinked_candidates(met, percent).join(tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    roots = connect(links.union(_compare(rest, texts, size, percent)))

    rooted = sets.select("id", "same", "n").join(roots, F.col("same") == F.col("node"), "left").select("id", "n", F.coalesce("root", "same").alias("root"))
    first = saved(rooted.filter("n > 0").groupBy("root").agg(F.min("id").alias("first")), "component-ids")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("first")).otherwise(F.col("id"))
    return rooted.join(first, "root", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def _shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Prefix n-grams that two sets have, each set with the number of matches it asks for.

    With a prefix longer by m - 1, two similar sets share at least m n-grams there. A set
    takes the m with the least cost: n-grams read, and comparisons, of which there are at
    most as many as n-grams read divided by m.
    """
    tokens = sets.select("same", "n", F.posexplode("prefix").alias("place", "token"))
    # Plain numbers, not structs, let Spark aggregate by hashing instead of sorting.
    several = tokens.groupBy("token").agg(F.count("*").alias("texts"), F.min("same").alias("hub"), F.min_by("n", "same").alias("hub_n"), F.max("same").alias("last")).filter("hub < last").drop("last")
    met = tokens.join(saved(several, "shared-ngrams"), "token").dropDuplicates(["same", "token"])
    plain = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    by_set = Window.partitionBy("same")
    costs = []
    for matches in range(1, MOST_MATCHES + 1):
        read = F.coalesce(F.sum(F.when(F.col("place") < plain + matches - 1, F.col("texts"))).over(by_set), F.lit(0))
        possible = F.ceil(F.col("n") * percent / F.lit(100)) >= matches
        costs.append(F.struct(F.when(possible, read * (1 + COMPARE_COST / matches)).otherwise(float("inf")).alias("cost"), F.lit(matches).alias("matches")))
    met = met.withColumn("matches", F.array_min(F.array(*costs))["matches"])
    return saved(met.filter(F.col("place") < plain + F.col("matches") - 1).select("same", "n", "token", "hub", "hub_n", "matches"), "prefix-matches")


def _alike(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow the similarity."""
    return pairs.filter(100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))


def _open_matches(hits: DataFrame, roots: DataFrame) -> DataFrame:
    """Matches of n-grams whose documents are in several components so far.

    ``main`` is the n-gram's largest component. ``host`` is the crowd that most of its
    documents are in; n-grams that are not common have none.
    """
    rooted = hits.join(roots, F.col("same") == F.col("node"), "left").select("same", "n", "token", "matches", "crowd", F.coalesce("root", "same").alias("root"))
    groups = rooted.groupBy("token", "root").agg(F.count("*").alias("texts")).groupBy("token").agg(F.max_by("root", "texts").alias("main"), F.count("*").alias("roots"))
    several = rooted.join(groups.filter("roots > 1").drop("roots"), "token")
    hosts = several.groupBy("token", "crowd").agg(F.count("*").alias("texts")).groupBy("token").agg(F.max_by("crowd", "texts").alias("host"), F.sum("texts").alias("texts"))
    return saved(several.join(hosts.filter(F.col("texts") > COMMON).drop("texts"), "token", "left"), "open-matches")


def _unlinked_candidates(open_hits: DataFrame, percent: int) -> DataFrame:
    """Pairs of different crowds that share enough prefix n-grams and are in different components so far.

    For each n-gram, the documents outside its largest component are paired with the
    others; those of the largest component are never paired with one another. Documents of a
    host have been compared with all who share the n-gram.
    """
    open_hits = open_hits.filter("host IS NULL OR crowd != host")
    outside = open_hits.filter("root != main")
    other = open_hits.select("token", *[F.col(c).alias(f"other_{c}") for c in ("same", "n", "matches", "crowd", "root")])
    pairs = outside.join(other, "token").filter("crowd != other_crowd AND root != other_root AND (other_root = main OR same < other_same)")
    pairs = _alike(pairs, percent).select(F.greatest("same", "other_same").alias("a"), F.least("same", "other_same").alias("b"), F.least("matches", "other_matches").alias("matches"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("matches").alias("matches")).filter("shared >= matches").select("a", "b")


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filled(batches):
            for at in range(0, b.num_rows, 256):
                some = b.slice(at, 256)
                left, right = ([g[s:e] for _, bounds, g in _sets(some.column(c), size) for s, e in zip(bounds[:-1], bounds[1:], strict=True)] for c in (2, 3))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
                either = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - both
                yield some.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))

    left, right = texts.toDF("a", "a_text"), texts.toDF("b", "b_text")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def _compare_crowds(crowds: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within crowds: sets outside a crowd's largest component are compared with the whole crowd."""
    members = crowds.join(roots, F.col("same") == F.col("node"), "left").select("same", "n", "crowd", F.coalesce("root", "same").alias("root"))
    parts = members.groupBy("crowd", "root").agg(F.count("*").alias("sets"))
    main = parts.groupBy("crowd").agg(F.max_by("root", "sets").alias("main"), F.count("*").alias("roots")).filter("roots > 1")
    members = members.join(main, "crowd").withColumns({"is_row": F.col("root") != F.col("main"), "is_column": F.lit(True)})
    return _compare_blocks(members, texts, size, percent)


def _compare_visits(open_hits: DataFrame, crowds: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between a crowd and the documents of other crowds that share a common n-gram with it."""
    visits = open_hits.filter("crowd != host").select("same", "n", "root", F.col("host").alias("crowd")).distinct()
    hosts = crowds.join(visits.select("crowd").distinct(), "crowd").join(roots, F.col("same") == F.col("node"), "left")
    both = visits.withColumn("is_row", F.lit(True)).union(hosts.select("same", "n", F.coalesce("root", "same"), "crowd", F.lit(False)))
    return _compare_blocks(both.withColumn("is_column", ~F.col("is_row")), texts, size, percent)


def _compare_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the rows and the columns of each crowd that are in different components.

    A crowd that is too large for one task has both dealt into blocks, and every pair of
    blocks is one group; small crowds share groups. A linked crowd costs nothing, and one with
    few rows is read about once.
    """
    weight = F.col("n") + SET_GRAMS
    sizes = members.groupBy("crowd").agg(*[F.ceil(F.sum(F.when(F.col(side), weight)) / BLOCK_GRAMS).alias(name) for side, name in (("is_row", "rows"), ("is_column", "columns"))])
    members = saved(members.join(sizes, "crowd").select("same", "n", "root", "crowd", "is_row", "is_column", "rows", "columns"), "open-crowds")
    single = (F.col("rows") <= 1) & (F.col("columns") <= 1)
    small = members.filter(single)
    lots = -(-(small.agg(F.sum(weight)).first()[0] or 1) // BLOCK_GRAMS)
    together = small.select("same", "root", "crowd", "is_row", "is_column", F.pmod(F.xxhash64("crowd"), F.lit(lots)).alias("lot"), F.lit(-1).cast("long").alias("rows"), F.lit(-1).cast("long").alias("columns"))

    def dealt(is_row: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("same"), F.col(own)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        side = members.filter(~single).filter("is_row" if is_row else "is_column")
        return side.select("same", "root", "crowd", F.lit(is_row).alias("is_row"), F.lit(not is_row).alias("is_column"), F.col("crowd").alias("lot"), block, every)

    blocks = together.unionByName(dealt(True, "rows", "columns")).unionByName(dealt(False, "columns", "rows")).join(texts, "same")
    result = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        sets = [g[s:e] for _, bounds, g in _sets(group["text"], size) for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
        ids, root, crowd, is_row, is_column = (group[c].to_numpy() for c in ("same", "root", "crowd", "is_row", "is_column"))
        order = np.argsort(crowd, kind="stable")
        found = [np.zeros((0, 2), np.int64)]
        for some in np.split(order, np.flatnonzero(np.diff(crowd[order])) + 1):
            found.append(some[_links([sets[i] for i in some], is_row[some], is_column[some], root[some], percent)])
        links = ids[np.concatenate(found)]
        return pa.table([links[:, 0], links[:, 1]], schema=result)

    return blocks.groupBy("lot", "rows", "columns").applyInArrow(compare, "a long, b long")


def _links(sets: list[np.ndarray], is_row: np.ndarray, is_column: np.ndarray, root: np.ndarray, percent: int) -> np.ndarray:
    """Places of similar sets, a row and a column each: as many pairs as it takes to connect all components that meet here."""
    rows, columns = np.flatnonzero(is_row), np.flatnonzero(is_column)
    length = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), length)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only n-grams that a row shares with a column can count.
    shared = (times > 1) & (np.bincount(gram, is_row[owner]) > 0) & (np.bincount(gram, is_column[owner]) > 0)
    owner, gram = owner[shared[gram]], (np.cumsum(shared) - 1)[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(rows), len(columns)), np.float32)
    width = min(COLUMNS, int(shared.sum()))
    for at in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(gram, [at, at + COLUMNS]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[some], gram[some] - at] = 1
        both += has[rows] @ has[columns].T
    either = length[rows][:, None] + length[columns] - both
    left, right = np.nonzero((100 * both >= percent * either) & (root[rows][:, None] != root[columns]))
    pairs = np.c_[rows[left], columns[right]]
    return pairs[_forest(root[pairs])]


def _forest(links: np.ndarray) -> np.ndarray:
    """Places of links that connect all that ``links`` connect, without any that closes a circle.

    A group of alike nodes has as many links as pairs, but needs fewer than it has nodes. In each
    step every tree hangs on the smallest of its smaller neighbours, if it has one.
    """
    nodes, ends = np.unique(links, return_inverse=True)
    ends, tree, place, needed = ends.reshape(-1, 2), np.arange(len(nodes)), np.arange(len(links)), []
    while True:
        low, high = np.sort(tree[ends[place]], axis=1).T
        apart = np.flatnonzero(low != high)
        if not len(apart):
            return np.concatenate([place[:0], *needed])
        apart = apart[np.argsort(low[apart], kind="stable")]
        place, low = place[apart], low[apart]
        hung, first = np.unique(high[apart], return_index=True)
        needed.append(place[first])
        above = np.arange(len(nodes))
        above[hung] = low[first]
        while (above != above[above]).any():
            above = above[above]
        tree = above[tree]
