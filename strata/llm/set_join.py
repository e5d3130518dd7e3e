"""Groups of documents with similar sets of shingles, by signature trees.

A tree has sets as leaves. Each node holds the bits of all tokens below it and the range of
their sizes. Two trees are walked down together: a pair of nodes is left as soon as the bits
they have in common, or their sizes, rule out a similar pair below. What is left at
the leaves is compared token by token, unless both sets are already in one group.

Sets that can't be similar never share a tree. Sets of about equal size are cut into so many
parts that a similar pair is equal in at least two of them, and equal parts lead
to one cluster. No pair is lost this way. Clusters are cut into pages of limited size, and
each page meets those of the same or the next range of sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import connected, saved
from strata.llm.words import mix, shingles, text_words
from strata.llm.workers import ship_package

#: Tokens in one page; two pages are compared in one task.
PAGE_TOKENS = 500_000
#: Children of a tree node, and pairs of nodes looked at together.
FAN_OUT, PAIRS = 8, 1 << 15
#: Bits per token of the largest set in a tree.
BITS_PER_TOKEN = 8

_CONTENT, _PLACE = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def size_ranges(percent: int, largest: int = 2**40) -> np.ndarray:
    """Where each range of sizes starts. Similar sets lie in the same range or in neighbouring ones."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def _parts(tokens: np.ndarray, ranges: np.ndarray, level: int, percent: int) -> np.ndarray:
    """One key for each part of a set, as it is cut in a range of sizes.

    A similar pair has at most ``apart`` tokens in one set only, so at least two of
    ``apart + 2`` parts are equal. One empty part can thus go without a key.
    """
    top = int(ranges[level + 1]) - 1
    apart = (100 - percent) * (top + top * 100 // percent) // (100 + percent)
    if level < 0 or not apart:
        return np.empty(0, np.uint64)
    part = (tokens % np.uint64(apart + 2)).astype(np.int64)
    counts = np.bincount(part, minlength=apart + 2)
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens ^ _CONTENT)[np.argsort(part, kind="stable")], out=sums[1:])
    ends = np.cumsum(counts)
    keys = mix((sums[ends] - sums[ends - counts]) + mix(np.arange(apart + 2, dtype=np.uint64) * _PLACE + np.uint64(level)))
    return keys if (counts == 0).sum() > 1 else keys[counts > 0]


def _set_id(tokens: np.ndarray) -> int:
    """One number for a set of tokens; equal sets have equal numbers."""
    return int(mix(mix(tokens ^ _CONTENT).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys``; the last two are NULL without words."""
    ranges = size_ranges(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, places in text_words(batch):
                sets = [shingles(hashes[a:b], words) for a, b in pairwise(places)]
                levels = np.searchsorted(ranges, [len(s) for s in sets], "right") - 1
                keys = [np.concatenate([_parts(s, ranges, level - i, percent) for i in (0, 1)]).view(np.int64) if len(s) else None
                        for s, level in zip(sets, levels)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, keys array<long>")


def _clusters(sketches: DataFrame) -> DataFrame:
    """``set_id, cluster``: sets that equal parts lead to from one another."""
    posts = sketches.select("set_id", F.explode("keys").alias("key"))
    shared = saved(posts.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
                   .filter("low < high").select("key", "low"), "shared-parts")
    met = posts.join(shared, "key").filter("set_id <> low").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    return connected(met.distinct()).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, tokens`` of the wanted sets, each read from the text of one document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, places in text_words(batch):
                sets = [shingles(hashes[a:b], words) for a, b in pairwise(places)]
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()),
                                                  pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 names=["set_id", "tokens"])

    texts = docs.join(wanted.select(F.col("doc_id").alias("_wanted")), F.col("doc_id").cast("long").eqNullSafe(F.col("_wanted")),
                      "left_semi")
    return texts.select("text").mapInArrow(run, "set_id long, tokens array<long>").dropDuplicates(["set_id"])


class SignatureTree:
    """Sets by size, under nodes of ``FAN_OUT`` children; the first level holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray], bits: int, height: int):
        sizes = np.array([len(s) for s in sets])
        marks = np.zeros((len(sets), bits // 64), np.uint64)
        tokens = np.concatenate(sets).view(np.uint64) >> np.uint64(20)
        owner = np.repeat(np.arange(len(sets)), sizes)
        place = tokens % np.uint64(bits)
        np.bitwise_or.at(marks, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        # Tokens that share a bit with others of their set can be in an overlap unseen.
        hidden = sizes - np.bitwise_count(marks).sum(axis=1)
        self.levels = [(marks, sizes, sizes, hidden)]
        for _ in range(height):
            marks, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(marks, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))


def _possible(one: SignatureTree, two: SignatureTree, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes can have a similar pair of sets below them."""
    (marks_a, low_a, high_a, hidden_a), (marks_b, low_b, high_b, hidden_b) = one.levels[level], two.levels[level]
    fits = (high_a[a] * 100 >= percent * low_b[b]) & (high_b[b] * 100 >= percent * low_a[a])
    a, b = a[fits], b[fits]
    most = np.bitwise_count(marks_a[a] & marks_b[b]).sum(axis=1) + np.minimum(hidden_a[a], hidden_b[b])
    fits[fits] = most * (100 + percent) >= percent * (low_a[a] + low_b[b])
    return fits


def tree_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two pages, or of one page if ``right`` is None.

    Sets are arrays of distinct sorted tokens. A link is a pair of positions, those of
    ``right`` counted on from ``left``. Pairs that earlier links connect are left out.
    """
    pages = [left] if right is None else [left, right]
    orders = [np.argsort([len(s) for s in page], kind="stable") for page in pages]
    widest = max(len(s) for page in pages for s in page)
    bits = 1 << max(6, int(BITS_PER_TOKEN * widest - 1).bit_length())
    height = 0
    while FAN_OUT ** (height + 1) < max(map(len, pages)):
        height += 1
    trees = [SignatureTree([page[i] for i in order], bits, height) for page, order in zip(pages, orders)]
    one, two = trees[0], trees[-1]
    sets, places = [s for page in pages for s in page], [orders[0], orders[-1] + (len(left) if right is not None else 0)]
    group, links = np.arange(len(sets)), []

    def root(x: np.ndarray) -> np.ndarray:
        while (group[x] != x).any():
            x = group[x]
        return x

    pairs_at_once = max(1, PAIRS * 64 // bits * 32)
    tops = [np.arange(len(t.levels[-1][1])) for t in (one, two)]
    waiting = [(height, *(g.ravel() for g in np.meshgrid(*tops, indexing="ij")))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > pairs_at_once:
            waiting += [(level, a[i:i + pairs_at_once], b[i:i + pairs_at_once]) for i in range(0, len(a), pairs_at_once)]
            continue
        if right is None:
            a, b = a[a <= b], b[a <= b]
        if not level:
            apart = root(places[0][a]) != root(places[1][b])
            a, b = a[apart], b[apart]
        fits = _possible(one, two, level, a, b, percent)
        a, b = a[fits], b[fits]
        if level:
            below = [np.arange(FAN_OUT) + n[:, None] * FAN_OUT for n in (a, b)]
            a, b = (x.ravel() for x in np.broadcast_arrays(below[0][:, :, None], below[1][:, None, :]))
            real = (a < len(one.levels[level - 1][1])) & (b < len(two.levels[level - 1][1]))
            waiting.append((level - 1, a[real], b[real]))
            continue
        for x, y in zip(places[0][a], places[1][b]):
            (i,), (j,) = root(np.array([x])), root(np.array([y]))
            if i != j:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if both * 100 >= percent * (len(sets[x]) + len(sets[y]) - both):
                    group[max(i, j)] = min(i, j)
                    links.append((int(x), int(y)))
    return links


def _page_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets of each cluster (``cluster, level, set_id, tokens``)."""
    kinds = ["cluster", "level"]
    size = F.size("tokens").cast("long")
    counts = members.groupBy(*kinds).agg(F.ceil(F.sum(size) / PAGE_TOKENS).alias("pages"))
    paged = saved(members.join(counts, kinds).withColumn("page", F.pmod(F.xxhash64("set_id"), "pages")).drop("pages"), "pages")
    pages = paged.groupBy(*kinds, "page").agg(F.count("*").alias("n"))
    one, two = (pages.select("cluster", *[F.col(c).alias(f"{c}{i}") for c in ("level", "page", "n")]) for i in (1, 2))
    same = (F.col("level1") == F.col("level2")) & (F.col("page1") == F.col("page2"))
    cells = one.join(two, "cluster").filter(
        "level2 = level1 + 1 OR (level2 = level1 AND page2 >= page1)").filter(~same | (F.col("n1") > 1)).select(
        "cluster", "level1", "page1", "level2", "page2", F.xxhash64("cluster", "level1", "page1", "level2", "page2").alias("cell"))
    sides = [cells.filter(~same if i == 2 else F.lit(True)).select(
        "cluster", F.col(f"level{i}").alias("level"), F.col(f"page{i}").alias("page"), "cell", F.lit(i).alias("side")) for i in (1, 2)]
    dealt = paged.join(sides[0].union(sides[1]), [*kinds, "page"]).select("cell", "side", "set_id", "tokens")

    def links(parts: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        table = pa.Table.from_batches(parts)
        sides, ids = (table.column(c).to_numpy() for c in ("side", "set_id"))
        sets = [s.values.to_numpy() for s in table.column("tokens")]
        first = int((sides == 1).sum())
        found = tree_links(sets[:first], sets[first:] or None, percent)
        return [(int(ids[x]), int(ids[y])) for x, y in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts = None, []
        for batch in batches:
            found, cells = [], batch.column("cell").to_numpy()
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]):
                if start < end and cells[start] != cell:
                    found += links(parts) if parts else []
                    cell, parts = cells[start], []
                parts.append(batch.slice(start, end - start))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
        if parts:
            found = links(parts)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell", "side").mapInArrow(run, "a long, b long")


def similar_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Needs ``doc_id`` and ``text``; other columns are not read. A document's set holds its
    distinct runs of ``words`` lower-cased words; a shorter document is one run. Documents
    are linked if their sets' intersection has at least ``percent`` percent of the union, and
    ``component_id`` is the smallest doc_id that links lead to. NULL texts and texts without
    words are linked with nothing. Rows without a doc_id, and rows that repeat one, each
    get a row. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    ranges = size_ranges(percent)
    sketches = saved(_sketch(docs, words, percent), "set-sketches")
    clusters = saved(_clusters(sketches), "clusters")
    entries = saved(sketches.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set-entries")
    wanted = entries.join(clusters, "set_id", "left_semi")
    size = F.size("tokens")
    level = F.size(F.filter(F.lit(ranges[ranges < 2**31].tolist()), lambda start: start <= size))
    members = _full_sets(docs, wanted, words).join(clusters, "set_id").withColumn("level", level)
    groups = connected(saved(_page_links(members, percent), "set-links")).select(F.col("node").alias("set_id"), "component")
    first = entries.join(groups, "set_id").groupBy("component").agg(F.min("doc_id").alias("linked"))
    ids = entries.withColumnRenamed("doc_id", "smallest").join(groups, "set_id", "left").join(first, "component", "left")
    return sketches.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("linked", "smallest", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_sets(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
