"""Approximate nearest neighbours by balanced posting lists.

Vectors are kept in lists around centroids. A vector near the boundary of several lists
is in each of them, so a query needs few lists. The centroids are found by walking a
graph that links each one to its nearest others, and a query reads only the lists whose
centroid is not much farther than the nearest. All vectors of those lists are compared
exactly.

Centroids come from a bounded sample, which is split in two again and again, the largest
part first, so that lists have about equal sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.workers import ship_package

#: Vectors that centroids are fitted on, and the most centroids.
SAMPLE, MOST_LISTS = 20_000, 2_048
#: Vectors per list that the number of lists aims at.
LIST_SIZE = 400
#: A vector joins the lists up to this ratio of the distance to its nearest centroid; most lists for one.
COPY_RATIO, COPIES = 1.1, 4
#: A query reads lists up to this ratio; most lists for one.
READ_RATIO, READS = 1.5, 48
#: Rows of one side that a task compares at once.
BLOCK = 4_096
#: Pairs whose exact cosine is taken at once.
PAIRS = 50_000


class CentroidGraph:
    """Unit centroids, each linked to its nearest others."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids = centroids.astype(np.float32)
        n = len(centroids)
        near = np.empty((n, min(links, max(1, n - 1))), np.int32)
        for start in range(0, n, 512):
            close = self.centroids[start:start + 512] @ self.centroids.T
            if n > 1:
                close[np.arange(len(close)), start + np.arange(len(close))] = -2
            near[start:start + 512] = np.argsort(-close, axis=1)[:, :near.shape[1]]
        # One link each to a far centroid keeps the graph in one piece.
        far = (np.arange(n) * 7 + n // 2 + 1) % n
        self.near = np.column_stack([near, far, (np.arange(n) + 1) % n])
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(np.int32))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for unit vectors, and their distances, nearest first."""
        parts = [self._search(vectors[i:i + 1024], width) for i in range(0, len(vectors), 1024)]
        ids, close = (np.concatenate(x) for x in zip(*parts))
        return ids, np.sqrt(np.maximum(0, 2 - 2 * close))

    def _search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        width = min(width, len(self.centroids))
        rows = np.arange(len(vectors))
        ids = np.tile(self.entries, (len(vectors), 1))
        close = vectors @ self.centroids[self.entries].T
        done = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(-close, axis=1)[:, :width]
            ids, close, done = (np.take_along_axis(x, order, 1) for x in (ids, close, done))
            if done.all():
                return ids, close
            pick = done.argmin(axis=1)
            done[rows, pick] = True
            near = self.near[ids[rows, pick]]
            found = np.einsum("qd,qmd->qm", vectors, self.centroids[near])
            known = (near[:, :, None] == ids[:, None, :]).any(axis=2)
            known |= np.triu(near[:, :, None] == near[:, None, :], 1).any(axis=1)
            found[known] = -np.inf
            ids, close = np.hstack([ids, near]), np.hstack([close, found])
            done = np.hstack([done, known])


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Up to ``lists`` unit centroids; the largest part is split in two each time."""
    import heapq

    random = np.random.default_rng(7)
    parts, fixed = [(-len(sample), 0, np.arange(len(sample)))], []
    made = 1
    while parts and len(parts) + len(fixed) < lists:
        _, _, rows = heapq.heappop(parts)
        own = sample[rows]
        ends = own[random.choice(len(rows), 2, replace=False)] if len(rows) > 1 else own[[0, 0]]
        for _ in range(6):
            lean = own @ (ends[0] - ends[1])
            side = lean > np.median(lean) if (lean > 0).mean() < 0.2 or (lean > 0).mean() > 0.8 else lean > 0
            if side.all() or not side.any():
                break
            ends = np.stack([own[side].mean(axis=0), own[~side].mean(axis=0)])
        if side.all() or not side.any():
            fixed.append(rows)  # equal vectors
            continue
        for half in (rows[side], rows[~side]):
            heapq.heappush(parts, (-len(half), made, half))
            made += 1
    means = np.stack([sample[rows].mean(axis=0) for rows in [*fixed, *(p[2] for p in parts)]])
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _listed(vectors: DataFrame, graph, ratio: float, most: int) -> DataFrame:
    """``id, vector`` once for each list that the ratio selects."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                lists, far = graph.value.search(_unit(_matrix(part.column("vector"))), most)
                row, place = np.nonzero(far <= far[:, :1] * ratio + 1e-6)
                rows = part.take(pa.array(row))
                yield rows.append_column("list", pa.array(lists[row, place], pa.int32()))

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, list int")


def _compared(posts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` nearest of each list for each query that reads it.

    A list with many rows on either side is cut into blocks, and each block of vectors
    meets each block of queries in a task of its own.
    """
    blocks = lambda side, name: side.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(posts, "rows").join(blocks(asked, "columns"), "list"))
    deal = lambda by: F.pmod(F.xxhash64("id"), F.col(by)).cast("int")
    spread = lambda by: F.explode(F.sequence(F.lit(0), F.col(by) - 1))
    cell = F.struct("list", "r", "c").alias("cell")
    left = posts.join(sizes, "list").withColumn("r", deal("rows")).withColumn("c", spread("columns"))
    right = asked.join(sizes, "list").withColumn("c", deal("columns")).withColumn("r", spread("rows"))

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
        found = []
        if len(ids) and len(own):
            v, q = (_matrix(t["vector"].combine_chunks()) for t in (vectors, queries))
            unit, asked_unit = _unit(v).astype(np.float64), _unit(q).astype(np.float64)
            for start in range(0, len(own), 512):
                rough = asked_unit[start:start + 512] @ unit.T
                rough[own[start:start + 512, None] == ids] = -np.inf
                keep = min(len(ids), 4 * k + 4)
                # Rough scores are off by rounding, so all that close to the last one kept go on: it may tie with them.
                least = np.partition(rough, -keep, axis=1)[:, -keep]
                row, at = np.nonzero(rough >= least[:, None] - 1e-6)
                row += start
                other = own[row] != ids[at]
                row, at = row[other], at[other]
                score = np.concatenate([np.empty(0), *(cosine(q[row[i:i + PAIRS]], v[at[i:i + PAIRS]]) for i in range(0, len(row), PAIRS))])
                order = np.lexsort((ids[at], -score, row))
                row, at, score = row[order], at[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                found.append((own[row[place < k]], ids[at[place < k]], score[place < k]))
        parts = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})

    left, right = (side.select("id", "vector", cell).groupBy("cell") for side in (left, right))
    return left.cogroup(right).applyInArrow(run, "query_id long, vec_id long, score double")


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest cosine per query.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read. A row is
    never its own neighbour. Ties go to the smaller vec_id. Vectors that are NULL, zero,
    or hold NULL or non-finite components take no part, nor do those whose length is not
    the most common one. Of equal vectors only the ``k + 1`` smallest ids can be an
    answer, so the index keeps those and a vector repeated many times makes no long list.
    A query that finds fewer than ``k`` in its lists reads all of them. Without usable
    vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = lambda t: t.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>")
                               .alias("vector")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = clean(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").take(1)
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    even = lambda t: clean(t).filter(F.size("vector") == lengths[0]["size"])
    same = Window.partitionBy("vector").orderBy("id")
    held = saved(even(vectors).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).drop("n"), "vectors")
    total = held.count()
    picked = held.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, total // SAMPLE))) == 0).select("vector").toArrow()
    lists = min(MOST_LISTS, max(1, total // LIST_SIZE))
    sample = _unit(_matrix(picked["vector"].combine_chunks())) if len(picked) else np.ones((1, lengths[0]["size"]), np.float32)
    graph = CentroidGraph(balanced_centroids(sample, lists))
    shared = spark.sparkContext.broadcast(graph)
    asked = saved(even(queries), "queries")
    posts = saved(_listed(held, shared, COPY_RATIO, COPIES), "posts")
    first = saved(_best(_compared(posts, _listed(asked, shared, READ_RATIO, READS), k), k), "nearest")
    full = first.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1))
    short = asked.join(full.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.take(1):
        return first
    everywhere = short.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(graph.centroids) - 1))))
    return _best(_compared(posts, everywhere, k).unionByName(first.drop("rank")), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
