"""Credentials in text, found with Spark's own functions only.

Three patterns find secrets by their form: assignments to a telling name, access
keys and long hexadecimal numbers. Other secrets are strings that look random. Two
character Markov models tell them from ordinary identifiers: one is trained on
random strings and one on identifiers, and a candidate is a secret if the random
model explains it better by a clear margin (log-likelihood ratio).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pattern, group that must be long enough, its least length. A match that is too
#: short is dropped after matching, so it still hides what it covers.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: What may be a random string: a run of 20 or more key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Cheap tests that every text with a span of the kind passes; others are searched no further.
LIKELY = {
    "assign": lambda text: _contains_any(F.lower(text), "password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": lambda text: text.contains("AKIA"),
    "hex": lambda text: F.regexp_like(text, F.lit(r"[0-9a-f]{32}")),
    "random": lambda text: F.regexp_like(text, F.lit(r"[A-Za-z0-9+/_-]{20}")),
}
#: Log-likelihood ratio per character pair, in nats, from which a string counts as random.
MARGIN = 0.5
#: Labelled samples for the Markov models: drawn from about this many documents.
SAMPLE = 20_000

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"


def _contains_any(text: Column, *words: str) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def _spans(text: Column, kind: str) -> Column:
    """Array of ``(start, end, rank, kind, value)`` of one kind's matches.

    What lies between the matches is what ``split`` returns, so running lengths
    give each match its place in code points.
    """
    pattern, group, least = PATTERNS.get(kind, (CANDIDATE, 0, 20))
    rank = [*PATTERNS, "random"].index(kind)
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"),
                        F.lit(kind).alias("kind"), piece["value"].alias("value"))
        found = F.when(F.length(piece["value"]) >= least, F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    spans = F.aggregate(pieces, start, step, lambda s: s["found"])
    return F.when(LIKELY[kind](text), spans).otherwise(empty)


def _code(char: Column) -> Column:
    """Place of a character in the alphabet, from 1; 0 for any other."""
    return F.instr(F.lit(_ALPHABET), char)


def _pairs(text: Column) -> Column:
    """Codes of each two neighbouring characters, as one number."""
    width = len(_ALPHABET) + 1
    places = F.sequence(F.lit(1), F.length(text) - 1)
    pair = F.transform(places, lambda i: _code(text.substr(i, F.lit(1))) * width + _code(text.substr(i + 1, F.lit(1))))
    return F.when(F.length(text) > 1, pair).otherwise(F.array().cast("array<int>"))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to identifier) for each pair of characters.

    ``samples`` has ``value`` and ``random`` (boolean label). The table has one entry
    for each pair of the alphabet, whatever the number of samples. Pairs start with a
    count of one half, so an unseen pair has a finite ratio.
    """
    width = len(_ALPHABET) + 1
    counts = {True: [0.5] * width**2, False: [0.5] * width**2}
    pairs = samples.select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    rows = {label: [sum(c[i * width:(i + 1) * width]) for i in range(width)] for label, c in counts.items()}
    return [math.log(counts[True][i] / rows[True][i // width]) - math.log(counts[False][i] / rows[False][i // width])
            for i in range(width**2)]


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Strings with known labels for the Markov models: ``value, random``.

    Random strings are digests of the document ids in base 64. Identifiers are words
    of the texts, joined by underscores, hyphens or capitals, some with a number, as
    names in code are. Both come from about ``sample`` documents, picked by hash; a name
    has up to 12 words, all from the first 400 characters of one text.
    """
    order = F.xxhash64("doc_id")
    one_in = max(1, docs.count() // sample)
    some = docs.filter(F.pmod(order, F.lit(one_in)) == 0).select("doc_id", "text", order.alias("order"))
    digest = F.base64(F.unhex(F.sha2(F.concat_ws(":", F.lit("random"), F.col("doc_id").cast("string")), 256)))
    randoms = some.select(F.rtrim(F.translate(digest, "=", " ")).alias("value"), F.lit(True).alias("random"))
    words = F.slice(F.regexp_extract_all(F.substring("text", 1, 400), F.lit(r"\b([A-Za-z]{2,12})\b"), F.lit(1)), 1, 12)
    number = F.when(F.col("order") % 2 == 0, F.concat(F.lit("_"), F.pmod("order", F.lit(1000)).cast("string"))).otherwise("")
    names = some.select("order", words.alias("w"), number.alias("n")).filter(F.size("w") >= 3)
    joined = F.explode(F.array(
        F.concat(F.array_join("w", "_"), "n"),
        F.concat(F.array_join(F.transform("w", F.initcap), ""), "n"),
        F.concat(F.array_join(F.transform("w", F.upper), "_"), "n"),
        F.concat(F.array_join(F.transform("w", F.lower), "-"), "n"),
    ))
    return randoms.union(names.select(joined.alias("value"), F.lit(False).alias("random")))


def find_secrets(docs: DataFrame, ratio: list[float] | None = None, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of ``(start, end, rank, kind, value)`` in text order.

    Places are code points, the end exclusive. Kinds are assign, access, hex and
    random; a random string that touches a span of another kind is left out. NULL and
    empty texts have no secrets. ``ratio`` is a table from ``train_ratio``; without it
    one is trained on ``labelled_strings(docs)``, which needs ``doc_id``. Repeated rows
    are each searched, and an empty table gives an empty result. Other columns pass
    through, but those named secrets, _base, _assign, _access, _hex or _random do not.
    """
    if ratio is None:
        ratio = train_ratio(labelled_strings(docs))
    body = F.coalesce(F.col(text), F.lit(""))
    table = F.array(*[F.lit(float(x)) for x in ratio])

    def random(span: Column) -> Column:
        pairs = _pairs(span["value"])
        total = F.aggregate(pairs, F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        return total > F.size(pairs) * F.lit(MARGIN)

    found = docs.withColumns({f"_{kind}": _spans(body, kind) for kind in [*PATTERNS, "random"]})
    base = F.concat(*[F.col(f"_{kind}") for kind in PATTERNS])
    free = F.filter("_random", lambda s: ~F.exists(
        "_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & random(s))
    found = found.withColumn("_base", base).withColumn("secrets", F.array_sort(F.concat("_base", free)))
    return found.drop("_base", *[f"_{kind}" for kind in [*PATTERNS, "random"]])


def _join(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by pattern, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind in PATTERNS],
                        F.sha2(_join(base), 256).alias("base_sha256"), _join(F.col("secrets")).alias("spans"))
