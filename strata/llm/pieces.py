"""SentencePiece encoding and decoding through a table of distinct chunks.

SentencePiece marks every space and, in the vocabularies meant here, has no piece
in which a marker follows another character. A merge therefore never crosses from
one marked word into the next: the ids of a text are those of its words, end to
end. Each worker process keeps a table from chunk (one word with its marker) to
ids, calls the library once for each chunk that it has not met, and joins the ids
of a text by position. No text leaves its task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.workers import ship_package

#: Entries of a worker's chunk table; a full table starts anew.
TABLE_ENTRIES = 600_000
#: Longer chunks are encoded without being kept.
KEPT_CHARS = 64
MODEL_FILE = "piece_bpe_32k.model"

_SPACED = re.compile(r" +[^ ]+| +$")


class ChunkTable(dict):
    """Chunk to its ids as bytes; asks ``encode`` for chunks that it lacks."""

    def __init__(self, encode: Callable[[str], list[int]], dtype: str, entries: int = TABLE_ENTRIES):
        super().__init__()
        self.encode, self.dtype, self.entries = encode, dtype, entries

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encode(chunk), self.dtype).tobytes()
        if len(chunk) <= KEPT_CHARS:
            if len(self) >= self.entries:
                self.clear()
            self[chunk] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with one SentencePiece model, given as bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.separable = not any("▁" in p.lstrip("▁") for p in pieces)
        # The library puts one marker before whatever it encodes, so a chunk is
        # looked up without its first space. The empty chunk is a marker alone.
        marker = [self.library.piece_to_id("▁")]
        self.table = ChunkTable(lambda chunk: self.library.encode(chunk) if chunk else marker, "<i4")

    def encode(self, text: str) -> np.ndarray:
        """Exactly the ids that the library gives for the whole text."""
        if not self.separable or "▁" in text or "\0" in text or not text:
            return np.array(self.library.encode(text), np.int32)
        if "  " in text or text[0] == " " or text[-1] == " ":
            chunks = [c[1:] for c in _SPACED.findall(" " + text)]
        else:
            chunks = text.split(" ")
        return np.frombuffer(b"".join(map(self.table.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(folder: str | None, name: str) -> bytes:
    """A tokenizer file from ``folder`` (default: the folder in TOKENIZER_DIR).

    It is read where the job starts and sent to the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL_FILE,
                  decode: bool = True) -> DataFrame:
    """Add ``ids`` (array of int) and, with ``decode``, ``decoded`` (string).

    Needs ``text``; NULL counts as the empty text, which has no ids. All other
    columns pass through, but those named ids or decoded are replaced. Texts are
    encoded whole, whatever their length, one at a time. Repeated rows each keep their
    row, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir, model))
    rest = [c for c in docs.columns if c not in ("ids", "decoded")]
    source = docs.select(*[docs[c] for c in rest])
    added = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    if decode:
        added.append(T.StructField("decoded", T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [codec.encode(x.as_py() or "") for x in part.column("text")]
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                values = np.concatenate(encoded) if encoded else np.empty(0, np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
                if decode:
                    columns.append(pa.array(map(codec.decode, encoded), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *(f.name for f in added)])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, *added]))


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``most_bytes`` of text, or one row."""
    if not batch.num_rows:
        return
    sizes = np.array([x or 0 for x in pc.binary_length(batch.column(text)).to_pylist()], np.int64)
    group = np.cumsum(sizes) // most_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_pieces(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
