"""Language identification by unigram pieces, over all segmentations.

For each language, every piece of a fixed public vocabulary has a probability. A word
can be cut into pieces in many ways; its probability is the sum over all of them, which
a forward pass from left to right gives without listing any. A text's score is the
product over its words. Piece probabilities are learned by expectation maximisation on
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.pieces import MODEL_FILE, read_model
from strata.llm.words import RunningHash, lower_ascii, mix, slices, text_bytes, word_places
from strata.llm.workers import ship_package

#: Pieces of up to this many bytes are used, so that one fits a 64-bit number.
PIECE_BYTES = 8
#: Longer words are scored in stretches of this many bytes.
WORD_BYTES = 31
#: The model is fitted on up to this many distinct texts of each language, picked by hash.
TRAINING_TEXTS = 500
TURNS = 3
UNKNOWN = "und"


class PieceIndex:
    """Finds the pieces that start at each byte of many words."""

    def __init__(self, pieces: list[bytes]):
        packed = [int.from_bytes(p, "little") for p in pieces]
        single = range(1, 256)  # every byte is a piece, so every word has a segmentation
        self.keys = np.unique(np.array([*packed, *single], np.uint64))
        self.bits = np.uint64(64 - 20)
        self.tables = []
        left = np.arange(len(self.keys))
        while len(left):
            table = np.zeros(1 << 20, np.int32)
            at = self._at(self.keys[left], len(self.tables))
            table[at] = left
            self.tables.append(table)
            left = left[table[at] != left]

    def _at(self, keys: np.ndarray, table: int) -> np.ndarray:
        return mix(keys + np.uint64(table * 0x9E3779B97F4A7C15 % 2**64)) >> self.bits

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's piece number; the number of pieces for what is no piece."""
        found = np.full(keys.shape, len(self.keys), np.int32)
        for number, table in enumerate(self.tables):
            guess = table[self._at(keys, number)]
            np.copyto(found, guess, where=self.keys[guess] == keys)
        return found

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """Piece numbers by (length - 1, word, start) for words padded with zero bytes."""
        n, width = words.shape
        padded = np.zeros((n, width + PIECE_BYTES), np.uint64)
        padded[:, :width] = words
        key = np.zeros((n, width), np.uint64)
        out = np.empty((PIECE_BYTES, n, width), np.int32)
        for i in range(PIECE_BYTES):
            byte = padded[:, i:i + width]
            key |= byte << np.uint64(8 * i)
            out[i] = self.find(key)
            out[i][byte == 0] = len(self.keys)
        return out


def _forward(lattice: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Probability of each prefix of each word: (position, word, language)."""
    _, n, width = lattice.shape
    ahead = np.zeros((width + 1, n, probability.shape[1]))
    ahead[0] = 1
    for end in range(1, width + 1):
        for length in range(1, min(PIECE_BYTES, end) + 1):
            ahead[end] += ahead[end - length] * probability[lattice[length - 1, :, end - length]]
    return ahead


def word_scores(index: PieceIndex, probability: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Log-probability of each zero-padded word in each language."""
    sizes = (words != 0).sum(axis=1)
    scores = np.empty((len(words), probability.shape[1]))
    order = np.argsort(sizes, kind="stable")
    for start in range(0, len(order), 4096):
        rows = order[start:start + 4096]
        some = words[rows, :max(1, sizes[rows].max())]
        ahead = _forward(index.lattice(some), probability)
        scores[rows] = np.log(np.maximum(ahead[sizes[rows], np.arange(len(rows))], 1e-300))
    return scores


def _distinct_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words (zero-padded, after a space), each word's number, and texts' places."""
    data = lower_ascii(data)
    starts, stops, _ = word_places(data, ends)
    parts = -(-(stops - starts) // WORD_BYTES)
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, stops = np.repeat(starts, parts) + nth * WORD_BYTES, np.repeat(stops, parts)
        stops = np.minimum(stops, starts + WORD_BYTES)
    _, first, number = np.unique(RunningHash(data)(starts, stops), return_index=True, return_inverse=True)
    words = np.zeros((len(first), WORD_BYTES + 1), np.uint8)
    words[:, 0] = 0x20
    at = starts[first][:, None] + np.arange(WORD_BYTES)
    inside = at < stops[first][:, None]
    words[:, 1:][inside] = data[at[inside]]
    return words, number, np.searchsorted(starts, ends)


class LanguageModel:
    """Piece probabilities per language, learned from labelled texts."""

    def __init__(self, pieces: list[bytes], texts: list[str], labels: list[str], turns: int = TURNS):
        self.index = PieceIndex(pieces)
        self.languages = sorted(set(labels))
        count = len(self.index.keys)
        self.probability = np.full((count + 1, len(self.languages)), 1.0 / count)
        self.probability[count] = 0
        examples = []
        for language in self.languages:
            own = pa.array([t for t, label in zip(texts, labels) if label == language], pa.string())
            words, number, _ = _distinct_words(*text_bytes(own))
            examples.append(list(self._lattices(words, np.bincount(number, minlength=len(words)))))
        for _ in range(turns if examples else 0):
            self.probability = np.stack([self._expected(e, i) for i, e in enumerate(examples)], axis=1)

    def _lattices(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Lattice, size and count of words, those of like size together."""
        sizes = (words != 0).sum(axis=1)
        order = np.argsort(sizes, kind="stable")
        for start in range(0, len(order), 4096):
            rows = order[start:start + 4096]
            yield self.index.lattice(words[rows, :sizes[rows].max()]), sizes[rows], counts[rows]

    def _expected(self, examples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], language: int) -> np.ndarray:
        """Expected share of each piece over all segmentations of one language's words."""
        probability = self.probability[:, [language]]
        seen = np.zeros(len(probability))
        for lattice, sizes, weight in examples:
            _, n, width = lattice.shape
            ahead = _forward(lattice, probability)[:, :, 0]
            behind = np.zeros((width + PIECE_BYTES + 1, n))
            behind[sizes, np.arange(n)] = 1
            for at in range(width - 1, -1, -1):
                for length in range(1, PIECE_BYTES + 1):
                    piece = lattice[length - 1, :, at]
                    behind[at] += probability[piece, 0] * behind[at + length]
            scale = weight / np.maximum(behind[0], 1e-300)
            for length in range(1, PIECE_BYTES + 1):
                piece = lattice[length - 1]
                share = ahead[:width].T * probability[piece, 0] * behind[length:length + width].T * scale[:, None]
                seen += np.bincount(piece.ravel(), share.ravel(), len(probability))
        # A small count for each piece keeps unseen ones possible.
        share = (seen[:-1] + 0.05) / (seen[:-1] + 0.05).sum()
        return np.append(share, 0.0)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        words, number, places = _distinct_words(*text_bytes(column))
        scores = word_scores(self.index, self.probability, words)[number]
        sums = np.zeros((len(scores) + 1, len(self.languages)))
        np.cumsum(scores, axis=0, out=sums[1:])
        total = sums[places[1:]] - sums[places[:-1]]
        best = total.argmax(axis=1)
        return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def short_pieces(model: bytes) -> list[bytes]:
    """The vocabulary's pieces of a few bytes, lower-cased, with spaces for markers."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [library.id_to_piece(i) for i in range(library.get_piece_size())
             if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    found = {p.replace("▁", " ").encode().lower() for p in plain}
    return sorted(p for p in found if 0 < len(p) <= PIECE_BYTES and b"\0" not in p)


@lru_cache(maxsize=1)
def _loaded(packed: bytes) -> LanguageModel:
    import pickle

    return pickle.loads(packed)


def train_languages(labelled: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL_FILE,
                    texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on rows of ``text, lang``: up to ``texts`` distinct texts of each language.

    They are those with the smallest hashes, so a rare language is learned from all its
    texts, and copies of a text count once. Rows without a text or language are not used.
    Without any row left the model knows no language.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter("text IS NOT NULL AND lang IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = usable.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= texts)
    rows = usable.join(F.broadcast(picked.drop("place")), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"])
    rows = rows.orderBy("lang", "hash").select("text", "lang").toArrow().to_pydict()
    return LanguageModel(short_pieces(read_model(tokenizer_dir, model)), rows["text"], rows["lang"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    Only ``text`` is looked at. A NULL text and one without a letter give ``und`` with
    score 0, as does every text when the model knows no language. All words of a text
    count, whatever its length. Repeated rows each get the same answer, and an empty table
    gives an empty result. A column named _letters is dropped.
    """
    import pickle

    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "_letters")]
    source = docs.select(*[docs[c] for c in columns], F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
                         .alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(shared.value)
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                best, score = np.full(len(part), -1), np.zeros(len(part))
                if known.languages:
                    best, score = known.predict(part.column("text"))
                best, score = np.where(letters, best, -1), np.where(letters & (best >= 0), score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*columns, "lang_pred", "score"])

    kinds = source.drop("_letters").schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(run, kinds)


def in_third(key: Column) -> Column:
    """Whether a key's checksum puts its row into the third that is held out."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; two thirds of them serve for training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(docs.filter(~in_third(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text", in_third(F.col("doc_id")).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
