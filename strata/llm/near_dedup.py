"""Near-duplicate documents by a MinHash inverted index.

A document's signature is the smallest hash of its shingles under each of many hash
functions. Two documents agree in a coordinate with the probability of their
similarity, so similar ones agree in at least ``MATCHES`` of ``COORDINATES``. Each
coordinate with its value is a key of an inverted index. A document is posted under
its rarest keys only: two signatures with enough keys in common must share one of
their ``COORDINATES - MATCHES + 1`` rarest, so common passages cost nothing and no
pair is lost.

Copies of one text are one entry of the index. Within a list of the index, entries are
first compared with one leading entry, which joins a large group by as many comparisons
as it has members. Entries that share a list but not yet a group are then joined on the
shingles that tell them from the list's leading entry: variants of one text that were changed
in different places share few of these, so they meet no more often than similar ones do.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import connected, saved
from strata.llm.words import mix, shingles, text_words
from strata.llm.workers import ship_package

#: At a similarity of 0.8, fewer than 38 of 64 coordinates agree once in about 10,000 pairs.
COORDINATES, MATCHES = 64, 38
#: Entries are compared with the leading entry of their lists until fewer than one
#: comparison in this many joins two groups.
LEADER_YIELD = 50

#: Pairs left after that are first compared by single bits of this many coordinates, and pass
#: up to so many standard deviations below the agreement that a similar pair has.
FINE_BITS, FINE_SPREAD = 2048, 4.3
#: Bits that mark the shingles of a set, to bound what two sets can have in common.
MARK_BITS = 4096

_SEEDS, _FINE_SEEDS = (np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)
                       for seed, n in ((20240501, COORDINATES), (20240502, FINE_BITS)))


def _signature(found: np.ndarray, seeds: np.ndarray = _SEEDS) -> np.ndarray:
    """The smallest hash of a non-empty set under each hash function, as 32-bit values."""
    least = np.full(len(seeds), 2**32 - 1, np.uint64)
    part = (1 << 18) // len(seeds)
    for start in range(0, len(found), part):
        hashes = (found[start:start + part] * seeds[:, None]) >> np.uint64(32)
        np.minimum(least, hashes.min(axis=1), out=least)
    return least.astype(np.uint32).view(np.int32)


def _set_id(found: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal numbers."""
    return int(mix(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, set_id, signature``; the last two are NULL without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, places in text_words(batch):
                sets = [shingles(hashes[a:b], words) for a, b in zip(places[:-1], places[1:])]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    part.column("text_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ], names=["doc_id", "text_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        run, "doc_id long, text_id long, n_shingles long, set_id long, signature array<int>")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, shingles`` (sorted 64-bit hashes) of the wanted sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, places in text_words(batch):
                sets = [shingles(hashes[a:b], words) for a, b in zip(places[:-1], places[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([_set_id(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["set_id", "shingles"])

    ids = wanted.select(F.col("doc_id").alias("wanted"))
    texts = docs.join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("wanted")), "left_semi")
    sets = texts.select("text").mapInArrow(run, "set_id long, shingles array<long>")
    return sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (v.values.to_numpy() for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    size = F.size("x") / F.size("y")
    x = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    near = pairs.join(x, "a").join(y, "b").filter(size.between(percent / 100, 100 / percent))
    return near.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _post(entries: DataFrame) -> DataFrame:
    """``key, set_id, met``: each entry under those of its rarest keys that others share.

    ``met`` is how often its keys occur in all: the most for the text that a large group
    of variants comes from.
    """
    keys = entries.select("set_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "set_id", F.xxhash64("coordinate", "value").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    mine = keys.join(shared, "key").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("k"))
    # Keys that no other entry has come first among the rarest.
    first = F.greatest(F.lit(0), F.lit(COORDINATES - MATCHES + 1) - (F.lit(COORDINATES) - F.size("k")))
    met = F.aggregate("k", F.lit(0).cast("long"), lambda total, k: total + k["n"]).alias("met")
    return mine.select("set_id", met, F.explode(F.slice("k", F.lit(1), first)).alias("k")).select("k.key", "set_id", "met")


def _groups(posts: DataFrame, links: DataFrame | None) -> DataFrame:
    """Posts with the group that each entry belongs to so far."""
    if links is None:
        return posts.withColumn("group", F.col("set_id"))
    found = connected(links).select(F.col("node").alias("set_id"), "component")
    return posts.join(found, "set_id", "left").select("key", "set_id", "met", F.coalesce("component", "set_id").alias("group"))


def _leader_pairs(posts: DataFrame, turn: int) -> DataFrame:
    """Each entry with the leading entry, of another group, that it shares most lists with."""
    rank = F.xxhash64("set_id", F.lit(turn)) if turn else F.col("met")
    leaders = posts.groupBy("key").agg(F.max(F.struct(rank.alias("rank"), "set_id", "group")).alias("top"))
    met = posts.join(leaders, "key").filter("group <> top.group")
    shared = met.groupBy("set_id", F.col("top.set_id").alias("leader")).agg(F.count("*").alias("n"))
    best = shared.groupBy("set_id").agg(F.max(F.struct("n", "leader")).alias("best"))
    return best.select(F.col("set_id").alias("a"), F.col("best.leader").alias("b"))


def _marks(found: np.ndarray) -> np.ndarray:
    """One bit for each shingle of a set; several shingles can have the same one."""
    bits = np.zeros(MARK_BITS, bool)
    bits[found.view(np.uint64) % np.uint64(MARK_BITS)] = True
    return np.packbits(bits).view(np.int64)


def _differences(posts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Entries of lists that hold several groups, by what tells them from the list's leading entry.

    ``top, set_id, group, size, differ, near, bits, marks``: ``differ`` are the shingles that only
    one of the entry and the leading entry ``top`` has, ``near`` tells whether these two are
    similar enough, ``bits`` has one bit of each of many signature coordinates of ``differ``,
    and ``marks`` one bit for each of its shingles.
    """
    mixed = posts.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                     F.max_by("set_id", F.struct("met", "set_id")).alias("top")).filter("low <> high")
    found = posts.join(mixed.select("key", "top"), "key").filter("set_id <> top").select("top", "set_id", "group").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ, near, bits, marks = [], [], [], []
            for x, top in zip(batch.column("shingles"), batch.column("leading")):
                x, top = (v.values.to_numpy() for v in (x, top))
                d = np.setxor1d(x, top, assume_unique=True)
                differ.append(d)
                near.append(len(d) * (100 + percent) <= (len(x) + len(top)) * (100 - percent))
                bits.append(np.packbits((_signature(d.view(np.uint64), _FINE_SEEDS) & 1).astype(bool)).view(np.int64))
                marks.append(_marks(d))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["top", "set_id", "group", "size"]).columns, pa.array(differ, pa.list_(pa.int64())),
                 pa.array(near, pa.bool_()), pa.array(bits, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                names=["top", "set_id", "group", "size", "differ", "near", "bits", "marks"])

    top = sets.select(F.col("set_id").alias("top"), F.col("shingles").alias("leading"))
    both = found.join(sets, "set_id").join(top, "top").withColumn("size", F.size("shingles").cast("long"))
    return both.select("top", "set_id", "group", "size", "shingles", "leading").mapInArrow(
        run, "top long, set_id long, group long, size long, differ array<long>, near boolean, "
        "bits array<long>, marks array<long>")


def _ones(words: Column | str) -> Column:
    """How many bits of an array of numbers are set."""
    return F.aggregate(words, F.lit(0), lambda total, word: total + F.bit_count(word))


def _open_pairs(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries that share a list, but no group, and could be similar enough.

    Two entries that are both near their list's leading entry have been linked through it.
    Of any other similar pair, both must share differences from that entry: at least
    ``(x.differ + y.differ - far * (x.size + y.size)) / 2`` of them. So each entry is posted under its
    rarest differences only, and the bits tell pairs apart that share fewer. The marks in
    common, with the shingles that share a mark with others of their set, are the most that
    two entries can share.
    """
    far = (100 - percent) / (100 + percent)
    sized = found.withColumn("n", F.size("differ")).withColumn("hidden", F.col("n") - _ones("marks"))
    posts = found.select("top", "set_id", F.explode("differ").alias("s"))
    often = posts.groupBy("top", "s").agg(F.count("*").alias("often")).filter("often > 1")
    rare = posts.join(often, ["top", "s"]).groupBy("top", "set_id").agg(
        F.sort_array(F.collect_list(F.struct("often", "s"))).alias("k"))
    least = F.when(F.col("near"), F.floor(F.col("n") * (1 - far) / 2) + 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.col("n") - F.col("size") * (100 - percent) / percent - 1e-6)))
    # Differences that no other entry has come first among the rarest.
    first = F.greatest(F.lit(0), F.size("k") - least + 1).cast("int")
    sides = saved(sized.join(rare, ["top", "set_id"]).select(
        "top", "set_id", "group", "size", "near", "n", "bits", "marks", "hidden", F.slice("k.s", F.lit(1), first).alias("s")), "open")
    entry = F.struct("set_id", "group", "size", "near", "n", "bits", "marks", "hidden")
    one, two = (sides.select("top", F.explode("s").alias("s"), entry.alias(name)) for name in ("x", "y"))
    total = F.col("x.n") + F.col("y.n")
    shared = (total - far * (F.col("x.size") + F.col("y.size"))) / 2
    alike = (1 + shared / (total - shared)) / 2
    differ = _ones(F.zip_with("x.bits", "y.bits", lambda a, b: a.bitwiseXOR(b)))
    most = _ones(F.zip_with("x.marks", "y.marks", lambda a, b: a.bitwiseAND(b))) + F.least("x.hidden", "y.hidden")
    possible = (shared <= F.least("x.n", "y.n")) & (
        differ <= FINE_BITS * (1 - alike) + FINE_SPREAD * F.sqrt(FINE_BITS * alike * (1 - alike))) & (most >= shared - 1e-6)
    return (one.filter("NOT x.near").join(two, ["top", "s"]).filter("x.group <> y.group AND (y.near OR x.set_id < y.set_id)")
            .filter(possible).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept, text_id, first``.

    Needs ``doc_id`` and ``text``; other columns are not read. A document's set holds
    its distinct runs of ``words`` lower-cased words; a shorter document is one run.
    Documents are linked if their sets' intersection has at least ``percent`` percent of
    the union. ``component_id`` is the smallest doc_id that links lead to. NULL texts and
    texts without words are linked with nothing. Rows that repeat a doc_id each get a
    row. ``text_id`` is the text's ``xxhash64``, and ``first`` tells whether doc_id and text
    are those of the group's first row, which also tells rows of one doc_id apart. An empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    sketches = saved(sketch(docs, words), "sketches")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    entries = saved(sketches.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min(place).alias("place"), F.first("signature").alias("signature")), "entries")
    posts = saved(_post(entries), "posts")
    wanted = entries.join(posts.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id")
    sets = saved(_full_sets(docs, wanted, words), "sets")
    links, joined, turn = None, True, 0
    while joined:
        pairs = saved(_leader_pairs(_groups(posts, links), turn), "leader-pairs")
        found = saved(_confirmed(pairs, sets, percent), "near-links")
        links, turn = found if links is None else links.union(found), turn + 1
        joined = found.count() * LEADER_YIELD > pairs.count()
    apart = saved(_differences(_groups(posts, links), sets, percent), "differences")
    near = apart.filter("near").select(F.col("set_id").alias("a"), F.col("top").alias("b"))
    rest = _confirmed(saved(_open_pairs(apart, percent), "open-pairs"), sets, percent)
    groups = connected(links.union(near).union(rest)).select(F.col("node").alias("set_id"), "component")
    first = entries.select("set_id", "place").join(groups, "set_id").groupBy("component").agg(
        F.min("place").alias("lead"))
    ids = groups.join(first, "component").select("set_id", "lead")
    own = F.coalesce("lead", "smallest", place)
    smallest = entries.select("set_id", F.col("place").alias("smallest"))
    return (sketches.drop("signature").join(smallest, "set_id", "left").join(ids, "set_id", "left")
            .select("doc_id", "n_shingles", own["doc_id"].alias("component_id"),
                    F.col("doc_id").eqNullSafe(own["doc_id"]).alias("kept"), "text_id", place.eqNullSafe(own).alias("first")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over runs of four words."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
    return found.drop("text_id", "first")
