"""Repeated and nearly repeated lines, by a segment-partition edit join.

A line within ``EDITS`` edits of another, cut into ``EDITS + 1`` segments, has at least
one segment that the other holds unchanged, and not far from the same place. Lines are
therefore posted under their segments, and again under the few substrings that could
match a segment of a line of similar length. Lines that share a key are compared by a
bit-parallel automaton that follows only the diagonals within the allowed edits.

Equal lines are one entry. In a long list all lines are first compared with one of
them, so that a large group of variants is joined without comparing all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import marked_rows
from strata.llm.tables import connected, saved
from strata.llm.words import RunningHash, mix, slices
from strata.llm.workers import ship_package

#: Lines at most this many edits (of characters) apart count as repeated.
EDITS = 2
#: Shorter lines are never removed: headings, bullets and brackets repeat by nature.
LEAST_CHARS = 24
#: Classes in which characters are counted, to tell unlike lines apart before they are paired.
LETTERS = 32


def segment(length: np.ndarray, number: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of one of the ``edits + 1`` segments of lines of a length."""
    base, longer = length // (edits + 1), length % (edits + 1)
    late = np.maximum(0, number - (edits + 1 - longer))  # the last segments take the rest
    return number * base + late, base + (number >= edits + 1 - longer)


def line_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, key, indexed``: each line's segments and the substrings that could match one.

    For a line ``gap`` characters shorter, the segment with ``number`` segments before it
    can only have moved by what the edits on its left and on its right leave open.
    """
    sizes = np.array([len(x) for x in lines], np.int64)
    at = np.cumsum(sizes) - sizes
    hashed = RunningHash(np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32))
    rows, keys, indexed = [], [], []

    def add(length: np.ndarray, number: int, start: np.ndarray, size: np.ndarray, own: bool) -> None:
        fits = np.flatnonzero((start >= 0) & (start + size <= sizes) & (size > 0))
        stretch = hashed((at + start)[fits], (at + start + size)[fits])
        keys.append(mix(stretch + (length[fits] * (edits + 1) + number).astype(np.uint64)))
        rows.append(fits)
        indexed.append(np.full(len(fits), own))

    for number in range(edits + 1):
        add(sizes, number, *segment(sizes, number, edits), True)
        for gap in range(edits + 1):
            start, size = segment(sizes - gap, number, edits)
            left, right = number, edits - number
            for move in range(max(-left, gap - right), min(left, gap + right) + 1):
                if gap or move:
                    add(sizes - gap, number, start + move, size, False)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(indexed)


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    Bit ``k`` of ``states[e]`` says that, after ``e`` edits, the place in ``b`` is
    ``k - edits`` ahead of that in ``a``.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    states = [1 << edits]
    for e in range(edits):
        states.append(states[0] | (states[e] << 1) & band)
    padded = [None] * edits + list(b) + [None] * (2 * edits)
    for i, char in enumerate(a):
        same = sum((padded[i + k] == char) << k for k in range(2 * edits + 1))
        ahead = [states[0] & same]
        for e in range(1, edits + 1):
            before = states[e - 1]
            ahead.append(states[e] & same | before | before >> 1 | (ahead[e - 1] << 1) & band)
        states = ahead
        if not states[-1]:
            return False
    return bool(states[-1] >> (edits + len(b) - len(a)) & 1)


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, body, at, line, line_id`` for each line that is long enough."""
    line = F.posexplode(F.split("text", "\n", -1)).alias("at", "line")
    lines = docs.select("doc_id", F.xxhash64("text").alias("body"), line)
    return lines.filter(F.length("line") >= least).withColumn("line_id", F.xxhash64("line"))


def _keys(lines: DataFrame, edits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "line", 2 << 20):
                ids, first = np.unique(part.column("line_id").to_numpy(), return_index=True)
                row, key, indexed = line_keys(part.column("line").take(pa.array(first)).to_pylist(), edits)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[row]), pa.array(indexed)],
                                                 names=["key", "line_id", "indexed"])

    return lines.select("line_id", "line").mapInArrow(run, "key long, line_id long, indexed boolean")


def _close(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Those of the pairs ``a, b`` of line ids that are close enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [within(x.as_py(), y.as_py(), edits) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = texts.select(F.col("line_id").alias("a"), F.col("line").alias("x"))
    y = texts.select(F.col("line_id").alias("b"), F.col("line").alias("y"))
    near = pairs.join(x, "a").join(y, "b").filter(F.abs(F.length("x") - F.length("y")) <= edits)
    return near.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _letters(texts: DataFrame) -> DataFrame:
    """``line_id, letters``: how many characters of each line fall into each of 32 classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (np.frombuffer(x.as_py().encode("utf-32-le"), np.uint32) % LETTERS for x in batch.column("line"))
            counts = [np.bincount(c, minlength=LETTERS).astype(np.int32) for c in codes]
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), pa.array(counts, pa.list_(pa.int32()))],
                                             names=["line_id", "letters"])

    return texts.select("line_id", "line").mapInArrow(run, "line_id long, letters array<int>")


def line_groups(lines: DataFrame, edits: int) -> DataFrame:
    """``line_id, component`` for lines that are close to another line."""
    keys = _keys(lines, edits)
    # A key matters if two lines have it, one of them as a segment.
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"),
                                     F.max("indexed").alias("any")).filter("low <> high AND any")
    shared = saved(shared.select("key", F.col("low").alias("lead")), "line-keys")
    # Few keys are shared. Other posts, and texts without a shared key, are left out before they are shuffled.
    posts = saved(marked_rows(keys, "key", shared).join(shared, "key").distinct(), "line-posts")
    posted = saved(posts.select("line_id").distinct(), "line-posted")
    # An inner join: a semi-join would be moved before the choice by marks, and shuffle every text.
    texts = marked_rows(lines.select("line_id", "line"), "line_id", posted).join(posted, "line_id")
    texts = saved(texts.dropDuplicates(["line_id"]), "line-texts")
    led = posts.filter("line_id <> lead").select(F.col("line_id").alias("a"), F.col("lead").alias("b")).distinct()
    links = saved(_close(led, texts, edits), "line-links")
    groups = connected(links).select(F.col("node").alias("line_id"), "component")
    placed = saved(posts.join(groups, "line_id", "left").select(
        "key", "line_id", "indexed", F.coalesce("component", "line_id").alias("group")), "line-groups")
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    open_lists = placed.join(mixed.select("key"), "key", "left_semi")
    sides = saved(open_lists.join(_letters(texts), "line_id"), "line-open")
    x, y = (sides.select("key", F.struct("line_id", "group", "indexed", "letters").alias(n)) for n in ("x", "y"))
    # One edit changes the number of letters in two classes by one at most.
    differ = reduce(add, [F.abs(F.get("x.letters", F.lit(i)) - F.get("y.letters", F.lit(i))) for i in range(LETTERS)])
    pairs = x.join(y, "key").filter(differ <= 2 * edits).filter("x.group <> y.group AND x.indexed AND (NOT y.indexed OR x.line_id < y.line_id)")
    pairs = pairs.select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b"))
    pairs = saved(pairs.distinct(), "line-pairs")
    rest = _close(pairs.join(led, ["a", "b"], "left_anti"), texts, edits)
    return connected(links.union(rest)).select(F.col("node").alias("line_id"), "component")


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with ``text`` without repeated lines, and ``n_lines`` and ``n_dropped``.

    Lines end at line feeds. Of equal lines, and of lines linked by at most ``edits``
    edits, the first by doc_id and place stays. Lines of fewer than ``least`` characters
    always stay. A text may become empty; NULL stays NULL with 0 lines. Rows that repeat
    both doc_id and text are treated alike. Other columns pass through, but those named
    n_lines or n_dropped are replaced. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    lines = _lines(docs, least)
    places = saved(lines.drop("line"), "lines")
    place = F.struct("doc_id", "body", "at")
    groups = saved(line_groups(lines, edits), "line-components")
    firsts = places.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    # A line that occurs once and is close to no other stays.
    grouped = saved(firsts.join(groups, "line_id", "left").filter("n > 1 OR component IS NOT NULL").withColumn(
        "component", F.coalesce("component", "line_id")), "line-repeats")
    keep = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("n")).filter("n > 1")
    repeated = grouped.select("line_id", "component").join(keep, "component").select("line_id", "keep")
    dropped = places.join(repeated, "line_id").filter(~place.eqNullSafe(F.col("keep")))
    marks = dropped.groupBy(F.col("doc_id").alias("_doc"), F.col("body").alias("_body")).agg(
        F.collect_set("at").alias("_drop"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_body"))
    split = F.split("text", "\n", -1)
    cleaned = F.array_join(F.filter(split, lambda line, at: ~F.array_contains("_drop", at)), "\n")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return docs.join(marks, same, "left").select(
        *[F.when(F.col("_drop").isNull(), F.col("text")).otherwise(cleaned).alias("text") if c == "text" else F.col(c)
          for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).alias("n_dropped"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines: ``doc_id, n_lines, n_dropped, text``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
