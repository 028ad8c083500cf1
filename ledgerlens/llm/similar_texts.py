"""Join documents whose sets of word shingles are nearly equal, exactly and without comparing all pairs.

Two sets whose Jaccard similarity reaches a high limit must agree on some part of
themselves. How that part is indexed depends on the size of the set:

* Small sets enumerate subsets of fixed size: the whole set and, where the
  similarity allows a difference, every subset with one shingle left out.
* Large sets are scanned through inverted lists. A hash divides the shingles
  into more classes than two similar sets can have differences, so the two hold
  the same shingles in some class, and each class is a list's key. A
  passage that thousands of documents share fills a class only together with
  the rest of their text, so it makes no long lists.

Enumeration costs one key per shingle as long as one may be left out and a
number that grows with the square beyond that, whereas the lists cost one key
for every few shingles; the boundary is where the former stops being cheaper.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import LOWER, bytes_hasher, mixed, text_runs, word_spans
from ledgerlens.llm.components import connected_components
from ledgerlens.session import cut_lineage

#: Sets per key that all others are compared with before those left over are compared with each other.
LEADERS = 3
#: Closest sets that each set left over is checked against first, and how many times more in every later turn.
CLOSEST = 4
MORE = 8
#: Sets that a task compares with each other at once, and the most blocks of a key.
BLOCK_ROWS = 2_000
BLOCKS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """When texts are similar, and how their sets are indexed for it."""

    shingle_words: int
    #: Least similarity: 100 * intersection >= percent * union.
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 99:
            raise ValueError("shingles need a word at least, and the percentage must lie between 50 and 99")

    @cached_property
    def small(self) -> int:
        """The largest set of which similar sets lack at most one shingle."""
        return max(n for n in range(1, 1000) if (100 - self.percent) * n // 100 <= 1)

    @cached_property
    def groups(self) -> np.ndarray:
        """Smallest sizes of the groups in which large sets are indexed; similar sets lie in one or in neighbours."""
        starts = [self.small + 1]
        while starts[-1] < 2**40:
            starts.append(int(starts[-1] * (100 / self.percent) ** 3) + 1)
        return np.array(starts)

    @cached_property
    def classes(self) -> np.ndarray:
        """Classes per group: three more than the differences between similar sets of the group."""
        return 3 + self.most_differences(self.groups[1:] - 1, self.groups[1:] - 1)

    def most_differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shingles that only one of two similar sets of these sizes can hold."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of a run of texts, in order of both."""
    starts, ends, row = word_spans(data, offsets)
    words = bytes_hasher(LOWER[data]).spans(starts, ends)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    combined = np.zeros(len(words), np.uint64)
    for i in range(shingle_words):
        combined = combined * np.uint64(0x9E3779B97F4A7C15)
        combined[: len(words) - i] += words[i:]
    full = np.flatnonzero(row[: len(row) - shingle_words + 1] == row[shingle_words - 1 :]) if len(row) >= shingle_words else row[:0]
    rows, hashes = [row[full]], [combined[full]]
    # A shorter text is one shingle of all its words.
    begin = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < shingle_words)).tolist():
        value = np.uint64(counts[i])
        for w in words[begin[i] : begin[i] + counts[i]]:
            value = mixed(np.array([value]) + w)[0]
        rows.append(np.array([i]))
        hashes.append(np.array([value], np.uint64))
    row, shingle = np.concatenate(rows), mixed(np.concatenate(hashes))
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))[: len(row)]
    return row[new], shingle[new]


def index_keys(row: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key) such that the sets of any two similar rows share a key, and the empty classes of each row."""
    most_empty = np.zeros(len(sizes), np.int64)
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, row, shingle)
    rows, keys = [], []
    small = np.flatnonzero((sizes > 0) & (sizes <= rule.small))
    rows.append(small)
    keys.append(total[small])
    one_out = sizes[row] * (100 - rule.percent) // 100 >= 1
    one_out &= sizes[row] <= rule.small
    rows.append(row[one_out])
    keys.append(total[row[one_out]] - shingle[one_out])
    for shift in (0, 1):  # its own group, and the next one if a similar set may lie there
        group = np.searchsorted(rule.groups, sizes, "right") - 1 + shift
        use = (sizes * 100 >= rule.percent * rule.groups[group]) & (group >= 0)
        classes = np.where(use, rule.classes[np.maximum(group, 0)], 0)
        base = np.cumsum(classes) - classes
        mine = use[row]
        r, s = row[mine], shingle[mine]
        at = base[r] + ((s >> np.uint64(20)) % classes[r].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(classes.sum()), np.uint64)
        np.add.at(sums, at, s)
        filled = np.bincount(at, minlength=len(sums)) > 0
        owner = np.repeat(np.arange(len(sizes)), classes)
        number = np.arange(len(sums)) - base[owner]
        tag = mixed((group[owner] * 2**32 + number).astype(np.uint64))
        rows.append(owner[filled])
        keys.append(sums[filled] + tag[filled])
        # With fewer filled classes than possible differences a set might agree with another on
        # empty classes only; such sets, one in hundreds, also list the shingles that hash lowest.
        empty = np.bincount(owner[~filled], minlength=len(sizes))
        most_empty = np.maximum(most_empty, empty)
        partner = np.minimum(sizes * 100 // rule.percent, rule.groups[group + 1] - 1)
        for i in np.flatnonzero(use & (classes - empty <= rule.most_differences(sizes, partner))).tolist():
            tokens = np.sort(s[np.searchsorted(r, i) : np.searchsorted(r, i, "right")])
            tokens = tokens[: sizes[i] - -(-rule.percent * sizes[i] // 100) + 1]
            rows.append(np.full(len(tokens), i))
            keys.append(tokens * np.uint64(3) + np.uint64(group[i]))
    return np.concatenate(rows), mixed(np.concatenate(keys)), most_empty


def _indexed(rule: Rule, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for base, data, offsets in text_runs(part.column(1)):
            row, shingle = shingle_sets(data, offsets, rule.shingle_words)
            size = len(offsets) - 1
            sizes = np.bincount(row, minlength=size)
            total = np.zeros(size, np.uint64)
            np.add.at(total, row, mixed(shingle))
            sets = mixed(total + sizes.astype(np.uint64)).view(np.int64)
            owner, key, empty = index_keys(row, shingle, sizes, rule)
            # Equal sets have equal keys: the first of them in this run lists them for all.
            _, leading = np.unique(sets, return_index=True)
            listed = np.zeros(size, bool)
            listed[leading] = True
            owner, key = owner[listed[owner]], key[listed[owner]]
            order = np.lexsort((key, owner))
            cuts = np.searchsorted(owner[order], np.arange(size + 1))
            keys = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(key[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).slice(base, size), part.column(2).slice(base, size), pa.array(sizes), pa.array(np.where(sizes > 0, sets, 0)),
                 pa.array(empty), keys],
                ["doc_id", "row_id", "n_shingles", "set_id", "empty", "keys"])


def parity_sketches(row: np.ndarray, shingle: np.ndarray, rows: int) -> list[bytes]:
    """For each set a row of bits, 4 to 8 per shingle; each shingle flips one.

    Bits that differ between two sketches never outnumber the shingles in which the
    sets differ. The two halves of a sketch, combined by exclusive or, are the sketch of half the size.
    """
    sizes = np.bincount(row, minlength=rows)
    bits = 1 << np.ceil(np.log2(np.maximum(4 * sizes, 64))).astype(np.int64)
    starts = np.append(0, np.cumsum(bits))
    at = starts[row] + (mixed(shingle) % bits[row].astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8), bitorder="little")
    return [packed[a:b].tobytes() for a, b in zip((starts[:-1] // 8).tolist(), (starts[1:] // 8).tolist(), strict=True)]


def _sets(rule: Rule, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for base, data, offsets in text_runs(part.column(1)):
            row, shingle = shingle_sets(data, offsets, rule.shingle_words)
            cuts = np.searchsorted(row, np.arange(len(offsets)))
            held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingle.view(np.int64)))
            sketches = pa.array(parity_sketches(row, shingle, len(offsets) - 1), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0).slice(base, len(offsets) - 1), held, sketches], ["set_id", "shingles", "sketch"])


def _closest(rule: Rule, most: int, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every set of a cell the ``most`` closest of those that its sketch doesn't tell from it.

    ``more`` marks sets that have further ones. A pair that is left out has this mark on both sides.
    Rows come sorted by key and cell.
    """
    rest = None
    for part in itertools.chain(parts, [None]):
        if part is not None:
            table = pa.Table.from_batches([part])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not rest.num_rows:
            continue
        key, cell, block, set_id, n, component = (rest.column(i).to_numpy() for i in range(6))
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (cell[1:] != cell[:-1])) + 1
        cuts = np.append(cuts, len(key)) if part is None else cuts
        left, right, more, start = [], [], [], 0
        for end in cuts.tolist():
            bits = _folded(rest.column(6).slice(start, end - start).to_pylist())
            its = slice(start, end)
            for i in range(start, end):
                differ = np.bitwise_count(bits[i - start] ^ bits).sum(axis=1, dtype=np.int64)
                # A cell of two blocks compares one with the other only.
                near = (differ <= rule.most_differences(n[i], n[its])) & (component[i] != component[its])
                near &= (block[i] != block[its]) | (cell[i] == block[i] * (BLOCKS + 1))
                found = np.flatnonzero(near)
                if len(found):
                    nearest = found[np.argsort(differ[found], kind="stable")[:most]]
                    left.append(np.full(len(nearest), set_id[i]))
                    right.append(set_id[start + nearest])
                    more.append(np.full(len(nearest), len(found) > most))
            start = end
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (left, right, more)], ["set_id", "other", "more"])
        rest = rest.slice(start)


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of words, each folded to the size of the shortest."""
    width = min(map(len, sketches)) // 8
    words = [np.frombuffer(s, np.uint64) for s in sketches]
    return np.stack([w if len(w) == width else np.bitwise_xor.reduce(w.reshape(-1, width)) for w in words])


def least_shared_keys(small: Column, large: Column, empty: Column, rule: Rule) -> Column:
    """Keys that two similar sets of these sizes share at least, if one has so many empty classes."""
    group = F.size(F.filter(F.array(*map(F.lit, rule.groups.tolist())), lambda start: start <= large))
    classes = F.get(F.array(F.lit(0), *map(F.lit, rule.classes.tolist())), group)
    differences = F.floor((small + large) * (100 - rule.percent) / (100 + rule.percent))
    return F.when(large <= rule.small, 1).otherwise(F.greatest(F.lit(1), classes - differences - empty))


def _sharing_enough(pairs: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (``a``, ``b``) that share as many keys as similar sets do.

    ``pairs`` has one row per key that ``x`` and ``y`` (structs of set and sizes) share.
    """
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy("x", "y").agg(F.count("*").alias("keys")).where(
        F.col("keys") >= least_shared_keys(F.least(x["n"], y["n"]), F.greatest(x["n"], y["n"]), F.least(x["empty"], y["empty"]), rule)
    ).select(x["set_id"].alias("a"), y["set_id"].alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of sets whose similarity reaches ``rule.percent``."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * shared >= rule.percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _closest_apart(placed: DataFrame, sets: DataFrame, rule: Rule, most: int) -> DataFrame:
    """For every set up to ``most`` others (``other``) per key, in other parts, whose sketches allow them to be similar.

    Edited copies of one text share keys by the thousand without being similar to
    each other, so their pairs are told apart by sketches inside the tasks. A key
    with more than ``BLOCK_ROWS`` sets is divided into blocks, and each cell of a
    task's work compares two of them.
    """
    blocks = F.least(F.lit(BLOCKS), F.ceil(F.count("*").over(Window.partitionBy("key")) / BLOCK_ROWS)).cast("int")
    split = placed.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("item.set_id"), F.col("blocks")).cast("long"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (
        F.least(b, F.col("block")) * BLOCKS + F.greatest(b, F.col("block"))))
    cells = split.select("key", F.explode(others).alias("cell"), "block", "item.set_id", "item.n", "part")
    rows = cells.join(sets.select("set_id", "sketch"), "set_id").select("key", "cell", "block", "set_id", "n", "part", "sketch")
    return rows.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(
        partial(_closest, rule, most), "set_id long, other long, more boolean").groupBy("set_id", "other").agg(F.max("more").alias("more"))


def _link_leftovers(near: DataFrame, shared: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """``near`` and further links, so that all similar sets which share a key hang together.

    A set needs one link to a group, not one to each of its members. So every set is
    checked against the closest ones of other groups only, and again against more of
    them as long as some are left that still lie in other groups.
    """
    by_key = Window.partitionBy("key")
    most = CLOSEST
    while True:
        placed = (
            shared.join(connected_components(near), F.col("item.set_id") == F.col("node"), "left")
            .select("key", "item", F.coalesce("component", "item.set_id").alias("part"))
            .withColumn("low", F.min("part").over(by_key)).withColumn("high", F.max("part").over(by_key)).where("low <> high")
        )
        found = cut_lineage(_closest_apart(placed, sets, rule, most))
        pairs = found.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        near = cut_lineage(near.union(_similar(pairs, sets, rule)))
        unfinished = found.where("more").select("set_id").distinct()
        if unfinished.isEmpty():
            return near
        shared = cut_lineage(shared.join(unfinished, F.col("item.set_id") == F.col("set_id"), "left_semi"))
        most *= MORE


def group_similar(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by near-equal sets of shingles of ``shingle_words`` words.

    Sets are linked if they share at least ``percent`` (50 to 99) percent of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable by links (null if none of
    the group has one), ``row_id``, a hash of id and text, and ``group_id``, which
    tells groups apart even without ids. Texts without a word are linked with
    nothing, not even each other, and have no ``group_id``; texts with equal sets
    are always linked. Rows that repeat an id, or have none, are judged by their
    own texts. Further columns are ignored.
    """
    rule = Rule(shingle_words, percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_id(docs).alias("row_id"))
    indexed = texts.mapInArrow(partial(_indexed, rule), "doc_id long, row_id long, n_shingles long, set_id long, empty long, keys array<long>")
    by_key = Window.partitionBy("key")
    item = F.struct("set_id", F.col("n_shingles").alias("n"), "empty")
    # Only keys that different sets share are followed up, and only sets with as many of them as a similar one implies.
    shared = (
        indexed.select(F.explode("keys").alias("key"), item.alias("item"))
        .withColumn("low", F.min("item").over(by_key)).withColumn("high", F.max("item").over(by_key))
        .where("low.set_id <> high.set_id").select("key", "item").dropDuplicates(["key", "item"])
    )
    shared = cut_lineage(shared)
    n = F.col("item.n")
    partnered = shared.groupBy("item").agg(F.count("*").alias("keys")).where(
        F.col("keys") >= F.when(n <= rule.small, 1).otherwise(least_shared_keys(F.floor(n * 100 / rule.percent), n, F.col("item.empty"), rule))).select("item")
    shared = cut_lineage(shared.join(partnered, "item"))

    heads = cut_lineage(indexed.select("doc_id", "row_id", "n_shingles", "set_id"))
    named = heads.where("n_shingles > 0").groupBy("set_id").agg(F.min(_ids_first()).alias("first"))
    needed = partnered.select("item.set_id").join(named, "set_id").select("set_id", "first.row_id")
    sets = cut_lineage(
        texts.join(needed, "row_id").dropDuplicates(["row_id"]).select("set_id", "text")
        .mapInArrow(partial(_sets, rule), "set_id long, shingles array<long>, sketch binary"))

    # First every set is compared with a few leaders of its keys: one orders all sets alike, so a
    # group of copies has the same leaders under all its keys, and hangs together through them.
    first = [F.min(F.struct(F.xxhash64("item.set_id", F.lit(i)), "item")).over(by_key)["item"] for i in range(LEADERS)]
    leaders = shared.select("key", "item", F.array_distinct(F.array(*first)).alias("leaders")).select(
        F.explode("leaders").alias("leader"), "item").where("leader.set_id <> item.set_id")
    near = cut_lineage(_similar(_sharing_enough(leaders.select(F.col("leader").alias("x"), F.col("item").alias("y")), rule), sets, rule))
    # Then sets that share a key and don't hang together yet are compared with each other.
    groups = connected_components(_link_leftovers(near, shared, sets, rule))

    member = named.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first.doc_id", F.coalesce("component", "set_id").alias("part"))
    smallest = member.groupBy("part").agg(F.min("doc_id").alias("smallest"))
    ids = member.join(smallest, "part").select("set_id", "smallest", "part")
    return heads.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        "row_id", F.when(F.col("n_shingles") > 0, F.col("part")).alias("group_id"))


def _row_id(docs: DataFrame) -> Column:
    """Key of a row; rows that repeat both id and text share it."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def _ids_first() -> Column:
    """Order of documents by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs``, that with the smallest ``doc_id``, of every group that ``group_similar`` finds.

    Rows without an id stay only where no other of their group has one, and one
    of rows that repeat both id and text stays. Texts without a word all stay.
    """
    rows = group_similar(docs, shingle_words, percent).where("group_id IS NOT NULL").groupBy("group_id", "doc_id", "row_id").agg(
        F.count("*").alias("copies"))
    first = rows.groupBy("group_id").agg(F.min(_ids_first())["row_id"].alias("first"))
    judged = cut_lineage(rows.join(first, "group_id").select(
        F.col("row_id").alias("judged_id"), (F.col("row_id") == F.col("first")).alias("stays"), "copies").where("NOT stays OR copies > 1"))
    same = _row_id(docs) == judged["judged_id"]
    kept = docs.join(judged, same, "left_anti")
    repeated = judged.where("stays")
    if repeated.isEmpty():  # saves a second pass over the texts
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
