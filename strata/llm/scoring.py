"""Language-model scores by logistic context mixing.

The model predicts a text bit by bit. For each number of preceding bytes from none to
five there is one predictor: counts of both bit values after that very context. The
predictors' log-odds are added with weights. Which weights, a gate decides by the bit's
place in its byte and by how often the longest context was seen. A last stage corrects
the mixed probability by what was observed after like predictions. Counts, weights and
corrections come from the whole corpus. The counts stay a distributed table, which grows
with the corpus; each distinct byte sequence is scored once, next to its contexts' counts.

Beside the model's score stands a simple one: words independent of each other, each as
frequent as in the training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import slices, text_words
from strata.llm.workers import ship_package

#: Preceding bytes of the longest context.
ORDER = 5
#: Newton steps in which the weights are learned, each over all byte sequences.
TURNS = 4
#: About so many most frequent byte sequences are scored in each task; the scores of the others are joined.
FREQUENT_RUNS = 1 << 20
#: So many most frequent words are counted in each task; the counts of the others are joined.
FREQUENT = 1 << 17
#: Number that stands for the end of a text among the words.
END = np.uint64(1)

_GUESS_BITS = 22
_GATES = 8 * 4
_STEPS = 33


def byte_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and where each text starts.

    A zero byte ends each text; what lies before a text's start counts as zero.
    """
    nothing, end = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\0"))
    closed = pc.binary_join_element_wise(column.fill_null("").cast(pa.large_binary()), nothing, end)
    _, places, raw = closed.buffers()
    ends = np.frombuffer(places, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]]
    run = data.astype(np.uint64)
    open_ = np.ones(len(data), bool)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.uint8)
        before[back:] = data[:-back]
        open_ &= before != 0
        run |= (before * open_).astype(np.uint64) << np.uint64(8 * back)
    return run, (ends - ends[0])[:-1]


def count_runs(docs: DataFrame) -> DataFrame:
    """``run, n``: how often each sequence of six bytes occurs in the texts."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, number = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
        return runs, np.bincount(number, np.concatenate([n for _, n in found])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                found.append(np.unique(byte_runs(part.column("text"))[0], return_counts=True))
                if sum(len(r) for r, _ in found) > 2_000_000:
                    found = [merged(found)]
                    if len(found[0][0]) > 1_000_000:
                        yield rows(*found.pop())
        if found:
            yield rows(*merged(found))

    def rows(runs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])

    return docs.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _bit(runs: np.ndarray, bit: int) -> np.ndarray:
    return (runs >> np.uint64(7 - bit)) & np.uint64(1) == 1


class Tally:
    """How often byte sequences occur, in their order, so that a range's count is a difference."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, order: int):
        self.part = np.uint64((1 << (8 * (order + 1))) - 1)
        self.runs, number = np.unique(runs & self.part, return_inverse=True)
        self.sums = np.append(0.0, np.cumsum(np.bincount(number, counts, len(self.runs))))

    def _below(self, runs: np.ndarray) -> np.ndarray:
        return self.sums[np.searchsorted(self.runs, runs)]

    def bits(self, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit of the last byte: zeros and ones seen there after the same context and bits."""
        start = runs & self.part & ~np.uint64(255)
        before, after = self._below(start), self._below(start + np.uint64(256))
        for bit in range(8):
            half, one = np.uint64(128 >> bit), _bit(runs, bit)
            middle = self._below(start + half)
            yield middle - before, after - middle
            before, after = np.where(one, middle, before), np.where(one, after, middle)
            start = start + half * one


class ContextMixer:
    """Gated weights of the predictors, and corrections."""

    def __init__(self):
        self.weights = np.full((_GATES, ORDER + 2), 1 / (ORDER + 1))
        self.weights[:, -1] = 0
        self._correct(np.zeros((_GATES, _STEPS)), np.zeros((_GATES, _STEPS)))

    def _correct(self, hits: np.ndarray, tries: np.ndarray) -> None:
        expected = 1 / (1 + np.exp(-np.linspace(-8, 8, _STEPS)))
        self.corrections = (hits + 20 * expected) / (tries + 20)

    def _mixed(self, runs: np.ndarray, tallies: list[Tally], own: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """Per bit: log-odds of each predictor, gate, mixed probability and its step.

        ``own``: leave the occurrence that is predicted out of the counts.
        """
        for bit, seen in enumerate(zip(*(t.bits(runs) for t in tallies))):
            one, inputs = _bit(runs, bit), np.ones((len(runs), ORDER + 2))
            for order, (zeros, ones) in enumerate(seen):
                if own:
                    zeros, ones = zeros - ~one, ones - one
                inputs[:, order] = np.log((ones + 0.1) / (zeros + 0.1))
            total = zeros + ones
            gate = bit * 4 + (total > 0).astype(int) + (total > 4) + (total > 64)
            odds = np.clip((inputs * self.weights[gate]).sum(axis=1), -14, 14)
            yield inputs, gate, 1 / (1 + np.exp(-odds)), np.clip(np.rint((odds + 8) * 2), 0, _STEPS - 1).astype(int)

    def statistics(self, runs: np.ndarray, counts: np.ndarray, tallies: list[Tally]) -> np.ndarray:
        """What ``learn`` needs to know of some byte sequences; adds up over all of them."""
        size = ORDER + 2
        slope, bend = np.zeros((_GATES, size)), np.zeros((_GATES, size, size))
        hits, tries = np.zeros(_GATES * _STEPS), np.zeros(_GATES * _STEPS)
        for part in _parts(len(runs)):
            n = counts[part].astype(float)
            for bit, (inputs, gate, p, step) in enumerate(self._mixed(runs[part], tallies, own=True)):
                one = _bit(runs[part], bit)
                for g in range(bit * 4, bit * 4 + 4):
                    own = gate == g
                    x, q, m = inputs[own], p[own], n[own]
                    slope[g] += x.T @ (m * (one[own] - q))
                    bend[g] += (x * (m * q * (1 - q))[:, None]).T @ x
                hits += np.bincount(gate * _STEPS + step, n * one, len(hits))
                tries += np.bincount(gate * _STEPS + step, n, len(tries))
        return np.concatenate([slope.ravel(), bend.ravel(), hits, tries])

    def learn(self, found: np.ndarray) -> None:
        """One Newton step towards the likeliest weights, from the statistics of all sequences."""
        size = ORDER + 2
        slope, bend, hits, tries = np.split(found, np.cumsum([_GATES * size, _GATES * size**2, _GATES * _STEPS]))
        bend = bend.reshape(_GATES, size, size) + np.eye(size)
        step = np.linalg.solve(bend, slope.reshape(_GATES, size, 1))[:, :, 0]
        self.weights += np.clip(step, -0.5, 0.5)
        self._correct(hits.reshape(_GATES, _STEPS), tries.reshape(_GATES, _STEPS))

    def log10(self, runs: np.ndarray, tallies: list[Tally]) -> np.ndarray:
        """Log-probability of each run's last byte after the others."""
        total = np.zeros(len(runs))
        for part in _parts(len(runs)):
            for bit, (_, gate, p, step) in enumerate(self._mixed(runs[part], tallies, own=False)):
                p = (p + self.corrections[gate, step]) / 2
                total[part] += np.log10(np.where(_bit(runs[part], bit), p, 1 - p))
        return total


def _parts(n: int, size: int = 50_000) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


def _whole_contexts(batches: Iterator[pa.RecordBatch], least: int = 500_000) -> Iterator[pa.Table]:
    """Sorted rows in blocks of some size; rows of equal ``near`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        near = batch.column("near").to_numpy()
        cut = int(np.searchsorted(near, near[-1]))
        if cut and sum(len(b) for b in held) + cut >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class CountedContexts:
    """Counts after every context of the training texts, and the model that mixes them.

    Rows with the same three bytes before the last go to one task, which so has all
    counts for the contexts of three bytes and more. Shorter contexts are few in any
    corpus (UTF-8 has some million sequences of three bytes), so every task gets them all.
    """

    def __init__(self, counted: DataFrame):
        self.counted, self.model = counted, ContextMixer()
        short = counted.groupBy(F.col("run").bitwiseAND(F.lit(0xFFFFFF)).alias("run")).agg(F.sum("n").alias("n")).toArrow()
        self.short = counted.sparkSession.sparkContext.broadcast(
            (short["run"].to_numpy().view(np.uint64), short["n"].to_numpy()))
        for _ in range(TURNS):
            found = self._mapped(counted.withColumn("asked", F.lit(True)), self._statistics(), "place int, value double")
            total = np.zeros(_GATES * ((ORDER + 2) * (ORDER + 3) + 2 * _STEPS))
            for place, value in found.groupBy("place").agg(F.sum("value")).collect():
                total[place] = value
            self.model.learn(total)

    def _mapped(self, rows: DataFrame, work: Callable, kinds: str) -> DataFrame:
        """``work`` on the rows that are ``asked``, with the tallies of all rows around them."""
        short = self.short

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near = [Tally(*short.value, order) for order in range(3)]
            for block in _whole_contexts(batches):
                runs, n = block["run"].to_numpy().view(np.uint64), block["n"].to_numpy()
                asked = block["asked"].to_numpy()
                yield work(runs[asked], n[asked], [*near, *(Tally(runs, n, order) for order in range(3, ORDER + 1))])

        near = F.shiftright("run", 8).bitwiseAND(F.lit(0xFFFFFF))
        return rows.select("run", "n", "asked", near.alias("near")).repartition("near").sortWithinPartitions(
            "near", "run").mapInArrow(run, kinds)

    def _statistics(self) -> Callable:
        model = self.model

        def work(runs: np.ndarray, n: np.ndarray, tallies: list[Tally]) -> pa.RecordBatch:
            found = model.statistics(runs, n, tallies)
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)],
                                              names=["place", "value"])

        return work

    def scores(self, rows: DataFrame) -> DataFrame:
        """``run, log``: log10 probability of the last byte of each row of ``run, n, asked`` that is asked."""
        model = self.model

        def work(runs: np.ndarray, n: np.ndarray, tallies: list[Tally]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(model.log10(runs, tallies))],
                                              names=["run", "log"])

        return self._mapped(rows, work, "run long, log double")

    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """The most frequent sequences, in order, and their scores."""
        level = F.floor(F.log2("n") * 4)
        levels = sorted(self.counted.groupBy(level.alias("level")).count().collect(), reverse=True)
        size = np.cumsum([count for _, count in levels])
        held = [at for (at, _), total in zip(levels, size) if total <= FREQUENT_RUNS]
        asked = level >= held[-1] if held else F.lit(False)
        found = self.scores(self.counted.withColumn("asked", asked)).toArrow()
        runs = found["run"].to_numpy().view(np.uint64)
        order = np.argsort(runs)
        return runs[order], found["log"].to_numpy()[order]

    def others(self, runs: DataFrame) -> DataFrame:
        """``run, log`` for any distinct ``run``, seen in training or not."""
        return self.scores(self.counted.withColumn("asked", F.lit(False)).union(
            runs.select("run", F.lit(0).cast("long"), F.lit(True))))


class RunScores:
    """Finds the scores of byte sequences in a sorted list."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray):
        # A last entry that no sequence equals, so that the list is never empty.
        self.runs, self.logs = np.append(runs, np.uint64(2**64 - 1)), np.append(logs, 0.0)
        self.guess = np.zeros(1 << _GUESS_BITS, np.int32)
        self.guess[self._place(runs)] = np.arange(len(runs))

    def _place(self, runs: np.ndarray) -> np.ndarray:
        return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _GUESS_BITS)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sequence's score, 0 for those not listed, and the places of these."""
        at = self.guess[self._place(runs)]
        missed = np.flatnonzero(self.runs[at] != runs)
        at[missed] = np.searchsorted(self.runs, runs[missed])
        unlisted = missed[self.runs[at[missed]] != runs[missed]]
        logs = self.logs[at]
        logs[unlisted] = 0
        return logs, unlisted


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word (by hash) and of the texts' end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, _ in text_words(batch):
                found, n = np.unique(np.append(words, np.full(len(part), END)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def _loaded(shared: Broadcast) -> RunScores:
    return RunScores(*shared.value["scores"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs``, with the scores that ``training`` supports.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``docs`` has ``doc_id, text, held_out``; ``training`` has ``text``. Tokens are words
    with A-Z in lower case, then one end. ``base_score`` adds the log10 frequencies of
    the tokens, with one added to each count. ``score`` is the mixing model's log10
    probability of the text's bytes and end. NULL counts as the empty text. Without
    training texts all counts are 0 and the model knows nothing. Repeated rows are each
    scored, and each count in training. Without ``docs`` the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = saved(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    contexts = CountedContexts(saved(count_runs(training), "byte-runs"))
    shared = spark.sparkContext.broadcast(
        {"words": words[order], "n": frequent["n"].to_numpy()[order], "scores": contexts.frequent()})
    kinds = "row long, doc_id long, held_out boolean, word long, run long, n long, known long, logs double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = shared.value["words"], shared.value["n"]
        scores = _loaded(shared)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, words, places in text_words(batch):
                text = np.repeat(np.arange(len(part)), np.diff(places))
                words, text = np.append(words, np.full(len(part), END)), np.append(text, np.arange(len(part)))
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                held = known[at] == words if len(known) else np.zeros(len(words), bool)
                logs = np.bincount(text[held], np.log10(n[at[held]] + 1.0), len(part))
                runs, starts = byte_runs(part.column("text"))
                rows = number + np.arange(len(part))
                number += len(part)
                found, unlisted = scores.find(runs)
                empty = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows), part.column("doc_id"), part.column("held_out"), empty, empty,
                    pa.array(np.bincount(text, minlength=len(part))), pa.array(np.bincount(text[held], minlength=len(part))),
                    pa.array(logs), pa.array(np.add.reduceat(found, starts))], names=names)
                yield left_over("word", rows[text[~held]], words[~held])
                yield left_over("run", rows[np.searchsorted(starts, unlisted, "right") - 1], runs[unlisted])

    def left_over(name: str, row: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        filled = {"row": pa.array(row), name: pa.array(values.view(np.int64))}
        return pa.RecordBatch.from_arrays([filled[f.name] if f.name in filled else pa.nulls(len(row), f.type)
                                           for f in fields], schema=fields)

    names = [c.split()[0] for c in kinds.split(", ")]
    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in kinds.split(", "))])
    source = docs.select(F.col("doc_id").cast("long"), "text", "held_out")
    scored = saved(source.mapInArrow(run, kinds), "scores")
    rare = scored.filter("word IS NOT NULL").select("row", "word").join(counts, "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    runs = scored.filter("run IS NOT NULL").select("row", "run")
    rest = runs.join(contexts.others(runs.select("run").distinct()), "run").groupBy("row").agg(F.sum("log").alias("rest"))
    base = F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n") * F.log10(F.lit(float(total + distinct + 1)))
    whole = scored.filter("n IS NOT NULL").join(rare, "row", "left").join(rest, "row", "left")
    return whole.select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def in_seventh(key: Column) -> Column:
    """Whether a key's checksum puts its row into the seventh that is held out."""
    return F.crc32(key.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; six sevenths of them serve for training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = in_seventh(F.col("doc_id"))
    return score_texts(docs.withColumn("held_out", held_out), docs.filter(~held_out))
