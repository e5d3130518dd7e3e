"""Token ids in binary shards with constant-time access by document key.

A store is a folder of shards in ascending key order. Each shard has two files:

- ``*.ids``: the ids of its documents end to end, each document closed by an end
  id, as little-endian unsigned integers of 2 or 4 bytes (by vocabulary size).
- ``*.index``: a minimal perfect hash from document key to slot. The slot holds a
  fingerprint of the key, the document's place in the shard and its number of rows.

``manifest`` (Parquet) has one row per shard: file names, key range, rows and ids.
Only files that it names belong to the store, so a repeated or lost task leaves at
most an unused file behind.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.pieces import KEPT_CHARS, ChunkTable, read_model, slices
from strata.llm.workers import ship_package
from strata.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: The stored key of rows without a doc_id.
NO_KEY = -2**63
#: Ids that one task reads back, if keys are asked for evenly.
TASK_IDS = 16_000_000
#: Entries of a worker's chunk table.
CHUNKS = 1_000_000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
MANIFEST = "shard string, width int, first_key long, last_key long, n_rows long, n_ids long"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys."""
    x = keys ^ np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) * _GOLDEN


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys to slots 0 to n - 1.

    Each level hashes the keys left over into a bit set of twice their number. A key
    that meets no other takes its bit; the rest go on to the next level. A key's slot
    is the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, left = [], keys
        while len(left):
            bits = -(-2 * len(left) // 64) * 64
            at = (_mix(left, len(levels)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(at, minlength=bits)[at] == 1
            taken = np.zeros(bits, bool)
            taken[at[alone]] = True
            levels.append(np.packbits(taken, bitorder="little").view("<u8"))
            left = left[~alone]
        return cls(np.concatenate([*levels, np.empty(0, "<u8")]), np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for keys that were not built in."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            at = (_mix(keys[left], level) % np.uint64(size * 64)).astype(np.int64)
            word = self.words[start + at // 64]
            bit = (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[start + at // 64] + below)[hit]
            left = left[~hit]
        return found


class ByteCodec:
    """Encodes with a byte-level BPE file of the tokenizers library.

    The split pattern of such vocabularies starts a new part at each space that a
    visible character follows. Texts are cut there, each distinct chunk is encoded by
    the library once, and the ids are joined by position. The new chunks of a text go to
    the library together: only the first token of each can begin with a space. The first
    chunk of a text has no space before it, so such chunks have a table of their own.
    """

    def __init__(self, tokenizer: bytes):
        import re

        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer.decode())
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.cut, self.blank = re.compile(r" (?=\S)"), re.compile(r" (?:\s|$)")
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.table = ChunkTable(lambda chunk: self._whole(" " + chunk), f"<u{self.width}", CHUNKS)
        self.firsts = ChunkTable(self._whole, self.table.dtype, CHUNKS // 10)
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _learn(self, chunks: list[str]) -> None:
        """Add chunks without spaces to the table, which starts anew when it is full."""
        joined = " " + " ".join(chunks)
        ids = np.array(self.library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.table.dtype)
        starts = (np.flatnonzero(self.opens[ids]) * self.width).tolist()
        if len(starts) != len(chunks):
            return  # the table asks for each chunk on its own
        if len(self.table) + len(chunks) > self.table.entries:
            self.table.clear()
        raw = ids.tobytes()
        self.table.update(zip(chunks, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))))

    def _whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """Exactly the library's ids of the whole text, as bytes."""
        if any(s in text for s in self.special):
            return np.array(self._whole(text), self.table.dtype).tobytes()
        if self.blank.search(text):
            first, *rest = self.cut.split(text)
        else:
            first, *rest = text.split(" ")
            new = [c for c in filterfalse(self.table.__contains__, set(rest)) if len(c) <= KEPT_CHARS]
            if new:
                self._learn(new)
        return self.firsts[first] + b"".join(map(self.table.__getitem__, rest))


@lru_cache(maxsize=1)
def _codec(tokenizer: bytes) -> ByteCodec:
    # Every core has a task of its own; threads of the library would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteCodec(tokenizer)


def _address(spark: SparkSession, folder: str) -> str:
    """A folder with its file system: for a plain path, the one that Spark uses by default."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _place(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address, for use in a task."""
    scheme, path = address.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{path}")


def _pack_index(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """The index of a shard: its sorted row keys and where the ids of each row end."""
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.build(distinct.view(np.uint64))
    slot = table.slots(distinct.view(np.uint64))
    columns = {"fingerprint": (_mix(distinct.view(np.uint64), 99) >> np.uint64(32)).astype("<u4"),
               "first": first.astype("<i8"), "rows": rows.astype("<i8")}
    for name, values in columns.items():
        columns[name] = np.empty_like(values)
        columns[name][slot] = values
    packed = io.BytesIO()
    np.savez(packed, words=table.words, sizes=table.sizes, ends=ends, **columns)
    return packed.getvalue()


def write_tokens(docs: DataFrame, folder: str, tokenizer_dir: str | None = None,
                 tokenizer: str = TOKENIZER_FILE, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` by ascending ``doc_id`` into a new store; returns its manifest.

    NULL and empty texts hold the end id alone. Rows that repeat a doc_id are all
    stored, next to each other, over several shards if they are many. Rows without a
    doc_id come first and are found by a NULL key; their stored key is the smallest
    long, so a doc_id of that value counts as NULL. An empty table gives a store
    without shards. Ranges of keys go to tasks, each of which writes its shard as a
    stream, so no task holds more than one text and the keys of its shard.
    """
    spark = docs.sparkSession
    address = _address(spark, folder)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_model(tokenizer_dir, tokenizer))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, out = _codec(shared.value), None
        place, path = _place(address)
        shard = f"shard-{uuid.uuid4().hex}"
        end = np.array([end_id], codec.table.dtype).tobytes()
        keys, ends, at = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                if out is None:
                    place.create_dir(path, recursive=True)
                    out = place.open_output_stream(f"{path}/{shard}.ids")
                keys.append(part.column("doc_id").to_numpy())
                for text in part.column("text"):
                    ids = codec.encode(text.as_py() or "") + end
                    out.write(ids)
                    at += len(ids) // codec.width
                    ends.append(at)
        if out is None:
            return
        out.close()
        rows = np.concatenate(keys)
        with place.open_output_stream(f"{path}/{shard}.index") as f:
            f.write(_pack_index(rows, np.array(ends, "<i8")))
        values = [shard, codec.width, int(rows[0]), int(rows[-1]), len(rows), at]
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([v] for v in values))), schema=schema)

    names = [c.split()[0] for c in MANIFEST.split(", ")]
    kinds = [pa.string(), pa.int32(), *[pa.int64()] * 4]
    schema = pa.schema(list(zip(names, kinds)))
    ranged = keyed.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ranged.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up the ``doc_id`` of each row of ``keys`` in a store.

    Returns ``doc_id, start, ids`` for each stored row of a key: the ids of all rows
    before it in the store, and its own ids with the end id, as little-endian unsigned
    32-bit integers. A NULL key finds the rows stored without one. Keys that the store
    lacks give no row, and repeated keys repeat their rows.
    """
    spark = keys.sparkSession
    address = _address(spark, folder)
    ship_package(spark)
    order = Window.orderBy("first_key", "last_key", "shard")
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "base", F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_ids"))
    listed = shards.orderBy("first_key", "last_key", "shard").toPandas()
    shared = spark.sparkContext.broadcast(listed)
    # Keys take little room, the ids behind them much: the number of tasks follows the ids.
    tasks = max(spark.sparkContext.defaultParallelism, int(listed["n_ids"].sum()) // TASK_IDS)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = (shared.value[c].to_numpy(np.int64) for c in ("first_key", "last_key"))
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(last, ids), np.searchsorted(first, ids, side="right")
            count = np.maximum(high - low, 0)  # a key's rows may lie in several shards
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, count)), pa.array((np.repeat(low, count) + nth).astype(np.int64))],
                names=["doc_id", "shard"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = _place(address)
        opened, current = None, None
        for batch in batches:
            ids, shard = (batch.column(i).to_numpy() for i in (0, 1))
            for number in np.unique(shard):
                if number != current:
                    row, current = shared.value.iloc[number], number
                    with place.open_input_file(f"{path}/{row['shard']}.index") as f:
                        index = np.load(io.BytesIO(f.read()))
                        index = {name: index[name] for name in index.files}
                    opened = place.open_input_file(f"{path}/{row['shard']}.ids")
                yield from _fetch(ids[shard == number], index, opened, int(row["width"]), int(row["base"]))

    wanted = keys.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"))
    located = wanted.mapInArrow(locate, "doc_id long, shard long")
    found = (located.repartitionByRange(tasks, "shard", "doc_id").sortWithinPartitions("shard", "doc_id")
             .mapInArrow(fetch, "doc_id long, start long, ids binary"))
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_KEY)))


def _fetch(keys: np.ndarray, index: dict, payload, width: int, base: int) -> Iterator[pa.RecordBatch]:
    """The stored rows of some keys of one shard, in batches of limited size."""
    codes = keys.view(np.uint64)
    slot = PerfectHash(index["words"], index["sizes"]).slots(codes)
    known = slot >= 0
    known[known] = index["fingerprint"][slot[known]] == (_mix(codes[known], 99) >> np.uint64(32)).astype(np.uint32)
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for key, at in zip(keys[known], slot[known]):
        for row in range(index["first"][at], index["first"][at] + index["rows"][at]):
            start = int(index["ends"][row - 1]) if row else 0
            raw = payload.read_at((int(index["ends"][row]) - start) * width, start * width)
            ids = np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes()
            held.append((int(key), base + start, ids))
            size += len(ids)
            if size > 4 << 20:
                yield _rows(held)
                held, size = [], 0
    if held:
        yield _rows(held)


def _rows(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*held)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, then read each document's back by its key."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    store = run_folder(spark, "tokens")
    write_tokens(docs, store)
    return read_tokens(docs.select("doc_id").distinct(), store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
