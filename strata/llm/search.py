"""Ranked lexical search: the best documents for each of many queries at once.

Texts are read once, into an index with one row per document: its terms as hashes, and a
sketch of them. A term hashes to one of ``SPOTS`` coordinates, and a coordinate keeps the most
occurrences that any of its terms has. A term's impact grows with its occurrences, so
the sketch gives an upper bound of the document's score for any query. A row depends on
its own document only: it stays right as others are added.

All queries are looked up in a sketch together. Each task scores the documents with the
highest bounds first, which gives each query a score that a result must reach, and then only
those others whose bound reaches it. What the tasks keep is ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import text_words
from strata.llm.workers import ship_package

#: Coordinates of a sketch, and the most occurrences that it tells apart.
SPOTS, MOST = 1 << 16, 255
#: Queries that are looked up together, and documents whose bounds are held at once.
QUERIES, ROWS = 2_000, 1_000
#: Stands for a missing doc_id, which comes before all others.
NO_ID = -2**63
#: Share of a document's length, in percent, by which its impacts are lowered.
LENGTH_SHARE = 50

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _text_terms(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Parts of a batch with each text's distinct terms (hashes in order) and their occurrences."""
    for part, hashes, places in text_words(batch, between=_BETWEEN):
        yield part, [np.unique(hashes[a:b], return_counts=True) for a, b in pairwise(places)]


def build_index(docs: DataFrame) -> DataFrame:
    """``doc_id, n_terms, terms, counts, spots, most`` of each text with a term.

    The last four are packed numbers: distinct terms with their occurrences, and the sketch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _text_terms(batch):
                rows = []
                for terms, often in texts:
                    spots, first = np.unique((terms >> np.uint64(48)).astype(np.uint16), return_index=True)
                    most = np.minimum(np.maximum.reduceat(often, first), MOST) if len(first) else first
                    rows.append((terms.tobytes(), often.astype(np.uint32).tobytes(), spots.tobytes(), most.astype(np.uint8).tobytes()))
                sizes = pa.array([int(often.sum()) for _, often in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                                 names=["doc_id", "n_terms", "terms", "counts", "spots", "most"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms binary, counts binary, spots binary, most binary").filter("n_terms > 0")


class Queries:
    """The distinct terms of some queries, and which query has which."""

    def __init__(self, texts: pa.RecordBatch):
        found: dict[object, list[np.ndarray]] = {}
        for part, terms in _text_terms(texts):
            for key, (own, _) in zip(part.column("item_id").to_pylist(), terms):
                found.setdefault(key, []).append(own)
        sets = {key: np.unique(np.concatenate(own)) for key, own in found.items()}
        self.keys = [key for key, own in sets.items() if len(own)]
        own = [sets[key] for key in self.keys]
        self.terms, self.which = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_inverse=True)
        self.starts = np.cumsum([0, *map(len, own)])[:-1]
        self.spots = (self.terms >> np.uint64(48)).astype(np.int64)
        self.weights = np.ones(len(self.terms), np.int64)

    def weigh(self, held: dict[int, int], documents: int, terms: int) -> None:
        """Set the weights from the number of documents that hold each term, and the corpus sizes."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)
        self.documents, self.total = documents, terms

    def impacts(self, often: np.ndarray, n_terms: int) -> np.ndarray:
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.documents // self.total
        return 1_000_000_000 * often // (1000 * often + 20 * length)

    def sums(self, impacts: np.ndarray) -> np.ndarray:
        """One number per query from one per term."""
        return np.add.reduceat((self.weights * impacts)[self.which], self.starts)

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of a text's terms are asked for, and their places here."""
        at = np.searchsorted(self.terms, terms)
        known = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms)
        return known, at[known]


def _holding(index: DataFrame, queries: Queries) -> dict[int, int]:
    """In how many documents each of the queries' terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                held[queries.places(np.frombuffer(terms, np.uint64))[1]] += 1
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["term", "n"])

    counts = index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counts.collect()}


def _bounds(queries: Queries, rows: pa.RecordBatch) -> np.ndarray:
    """An upper bound of the score of each document (rows) for each query (columns)."""
    found, sketch = np.zeros((rows.num_rows, len(queries.keys)), np.int64), np.zeros(SPOTS, np.int64)
    for i, (n, spots, most) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("n_terms", "spots", "most")))):
        spots, most = np.frombuffer(spots, np.uint16), np.frombuffer(most, np.uint8).astype(np.int64)
        sketch[spots] = np.where(most == MOST, 1_000_000, queries.impacts(most, n))
        found[i] = queries.sums(sketch[queries.spots])
        sketch[spots] = 0
    return found


def _scores(queries: Queries, rows: pa.RecordBatch) -> np.ndarray:
    """The exact score of each document (rows) for each query (columns)."""
    found = np.zeros((rows.num_rows, len(queries.keys)), np.int64)
    for i, (n, terms, counts) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("n_terms", "terms", "counts")))):
        impacts, (known, at) = np.zeros(len(queries.terms), np.int64), queries.places(np.frombuffer(terms, np.uint64))
        impacts[at] = queries.impacts(np.frombuffer(counts, np.uint32)[known].astype(np.int64), n)
        found[i] = queries.sums(impacts)
    return found


class _Best:
    """The ``best`` results of each query among the documents that one task has scored."""

    def __init__(self, queries: int, best: int):
        self.best, self.least = best, np.ones(queries, np.int64)
        self.query = self.doc = self.score = np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self.least)
        query, doc, score = (np.concatenate(x) for x in (
            (self.query, query), (self.doc, docs[row]), (self.score, scores[row, query])))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.best - 1
        self.least[query[last]] = score[last]
        kept = rank < self.best
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]


def _ranked(index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``query, rank, doc_id, score`` of the ``best`` documents of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Best(len(queries.keys), best)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                docs = rows.column("doc_id").fill_null(NO_ID).to_numpy()
                bounds = _bounds(queries, rows)
                top = np.partition(bounds, -best, axis=0)[-best] if len(bounds) > best else 0
                first = (bounds >= np.maximum(top, found.least)).any(axis=1)
                found.add(docs[first], _scores(queries, rows.filter(pa.array(first))))
                rest = ~first & (bounds >= found.least).any(axis=1)
                found.add(docs[rest], _scores(queries, rows.filter(pa.array(rest))))
        yield pa.RecordBatch.from_arrays([pa.array(found.query), pa.array(found.doc, mask=found.doc == NO_ID), pa.array(found.score)],
                                         names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return index.mapInArrow(run, "query long, doc_id long, score long").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for each item: ``item_id, rank, doc_id, score``.

    Needs ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``items``; other columns
    are not read. Terms are runs of letters and digits of ASCII and of any other characters
    beyond it, with A to Z in lower case. Only scores above 0 count; of equal scores the smaller
    doc_id comes first, and NULL before it. Each row of ``docs`` is a document of its own, also if it
    repeats another. Rows of ``items`` with the same item_id are one query. Texts that are NULL or
    have no terms match nothing, and an empty table gives an empty result.

    ``items`` is a set of queries that the driver can hold; tasks hold ``QUERIES`` of them at once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n").alias("text")).orderBy("item_id").toArrow()
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    index = saved(build_index(docs), "search-index")
    documents, terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    results = spark.createDataFrame([], schema)
    for start in range(0, asked.num_rows if documents else 0, QUERIES):
        queries = Queries(asked.slice(start, QUERIES).combine_chunks().to_batches()[0])
        if not queries.keys:
            continue
        queries.weigh(_holding(index, queries), documents, terms)
        keys = spark.createDataFrame(list(enumerate(queries.keys)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results = results.union(_ranked(index, queries, best).join(F.broadcast(keys), "query").select(
            "item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see which could hold parts of it."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, items)
