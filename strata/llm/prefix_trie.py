"""The trie of conversation beginnings: which turns many conversations share from the start.

A node is a sequence of first turns. Its members are the conversations that start with it,
so its turns need to be stored, encoded or computed once for all of them.

The first turns of a conversation become columns, and one SQL ``ROLLUP`` over these columns
aggregates the members of all nodes at once. Longer conversations go on in further rows
of columns, keyed by the node that the row before ended in. The number of Spark jobs thus
does not depend on the length of the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.mixing import word_count
from strata.llm.tables import saved

#: Turns in one row of columns.
COLUMNS = 8
#: Conversation ids that differ only in this many last bits are listed together.
LISTED_BITS = 12


def _marks(place: Column, a: Column, b: Column) -> list[Column]:
    """What a turn at a place adds to the id of a node: two numbers, 0 without a turn."""
    return [F.when(a.isNull(), F.lit(0)).otherwise(F.xxhash64(*parts)) for parts in ((place, a, b), (b, a, place))]


def turn_columns(turns: DataFrame) -> DataFrame:
    """One row per conversation and ``COLUMNS`` turns.

    ``conv_id, block, before1, before2`` (the id of the node before the row), ``a1, b1, a2 ...``
    (the turns, as two hashes each), ``w0, w1 ...`` (words up to each turn), ``turns, words``
    (of the whole conversation) and ``end1, end2`` (the node of the whole conversation, in
    its last row).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        word_count(text).alias("w"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumn("place", F.row_number().over(ordered).cast("long") - 1)
    one, two = _marks(F.col("place"), F.col("a"), F.col("b"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({"m1": one, "m2": two}).select(
        "*", F.bit_xor("m1").over(so_far).alias("id1"), F.bit_xor("m2").over(so_far).alias("id2"),
        F.sum("w").over(so_far).alias("up_to"), F.count("*").over(whole).alias("turns"), F.sum("w").over(whole).alias("words"))
    column = F.col("place") % COLUMNS
    at = lambda i, value: F.max(F.when(column == i, value))
    last = lambda name: F.max(F.when(F.col("place") == F.col("turns") - 1, F.col(name)))
    return placed.groupBy("conv_id", F.floor(F.col("place") / COLUMNS).alias("block")).agg(
        at(0, F.col("id1").bitwiseXOR(F.col("m1"))).alias("before1"), at(0, F.col("id2").bitwiseXOR(F.col("m2"))).alias("before2"),
        *[at(i, F.col(c)).alias(f"{c}{i + 1}") for i in range(COLUMNS) for c in "ab"],
        at(0, F.col("up_to") - F.col("w")).alias("w0"), *[at(i, F.col("up_to")).alias(f"w{i + 1}") for i in range(COLUMNS)],
        F.max("turns").alias("turns"), F.max("words").alias("words"), last("id1").alias("end1"), last("id2").alias("end2"))


def _rolled_up(rows: DataFrame, figures: str) -> DataFrame:
    """``depth, id1, id2, up1, up2`` (the parent's id) of every node, with ``figures`` over its members.

    A name ``w`` in braces stands for the node's own words, ``before`` for those of the turns above.
    """
    pairs = ", ".join(f"(a{i}, b{i})" for i in range(1, COLUMNS + 1))
    sums = ", ".join(f"max(w{i}) AS w{i}" for i in range(COLUMNS + 1))
    found = rows.sparkSession.sql(
        f"SELECT block, before1, before2, {pairs.replace('(', '').replace(')', '')}, {sums}, {figures}, "
        f"{COLUMNS} - bit_count(grouping_id()) DIV 2 AS level "
        f"FROM {{rows}} GROUP BY block, before1, before2, ROLLUP ({pairs})", rows=rows)
    level = F.col("level").cast("int")
    pick = lambda names: F.get(F.array(*names), level - 1)
    marks = [_marks(F.col("block") * COLUMNS + i, F.col(f"a{i + 1}"), F.col(f"b{i + 1}")) for i in range(COLUMNS)]
    columns = {"depth": F.col("block") * COLUMNS + level}
    for n in (1, 2):
        own = [m[n - 1] for m in marks]
        columns[f"id{n}"] = reduce(Column.bitwiseXOR, own, F.col(f"before{n}"))
        columns[f"up{n}"] = F.when(level > 0, columns[f"id{n}"].bitwiseXOR(pick(own)))
    columns["above"] = F.when(level > 0, pick([f"w{i}" for i in range(COLUMNS)])).otherwise(0)
    columns["own_words"] = F.when(level > 0, pick([f"w{i + 1}" for i in range(COLUMNS)]) - columns["above"]).otherwise(0)
    # A shorter conversation has no turn in this column, and the row before has its last node.
    real = F.when(level > 0, pick([f"a{i + 1}" for i in range(COLUMNS)]).isNotNull()).otherwise(F.col("block") == 0)
    kept = [c for c in found.columns if c not in rows.columns and c != "level"]
    return found.filter(real).select(*[c.alias(n) for n, c in columns.items()], *kept)


def _id_lists(ends: DataFrame) -> DataFrame:
    """``id1, id2, ends_sha256`` over the ids of the conversations that end in a node.

    The ids are put together in stretches. The hash then takes these one after the other,
    so no list is ever held as a whole.
    """
    part = F.shiftright("conv_id", LISTED_BITS).alias("part")
    listed = ends.groupBy("id1", "id2", part).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done = lambda found: pa.RecordBatch.from_pylist(
            [dict(zip(("id1", "id2", "ends_sha256"), (*key, d.hexdigest()))) for key, d in found], schema=schema)
        schema = pa.schema([("id1", pa.int64()), ("id2", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("id1", "id2", "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        found.append((node, digest))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield done(found)
        if node:
            yield done([(node, digest)])

    return listed.repartition("id1", "id2").sortWithinPartitions("id1", "id2", "part").select("id1", "id2", "ids").mapInArrow(
        run, "id1 long, id2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further conversations (``conv_id``), which have no turns.
    Turns are taken in order of ``turn``, NULL first; equal ones in an order fixed by their
    content, and rows that repeat each count as a turn. NULL roles and texts are empty.
    Rows without a conv_id are left out, other columns are not read, and without any
    conversation there is no node.

    - ``conv_id``: smallest member; ``depth``: number of turns; ``parent_conv_id``: the parent's
      conv_id, NULL for the root
    - ``n_convs``: members; ``n_children``: nodes one turn longer; ``n_leaves``: nodes without
      children at or below this one
    - ``saved_tokens``: words that need not be repeated at or below this node if each node's
      last turn is kept once for all members
    - ``ends_sha256``: over the ids of the members that end here, ascending, with commas
    """
    rows = turn_columns(turns)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL").distinct().join(
            rows.select("conv_id"), "conv_id", "left_anti")
        given = {"block": 0, "before1": 0, "before2": 0, "w0": 0, "turns": 0, "words": 0, "end1": 0, "end2": 0}
        rows = rows.unionByName(silent.select("conv_id", *[F.lit(v).cast("long").alias(k) for k, v in given.items()]),
                                allowMissingColumns=True)
    rows = saved(rows, "turn-columns")
    nodes = saved(_rolled_up(rows, "min(conv_id) AS conv, count(*) AS n_convs, max(turns) AS longest, sum(words) AS all_words"),
                  "trie-nodes")
    # A conversation owns the nodes whose smallest member it is: the last part of its path.
    # Sums over the nodes below a node are thus sums over members, of what each one owns.
    owned = saved(nodes.groupBy("conv").agg(
        F.sum("own_words").alias("owned"), F.count_if(F.col("longest") == F.col("depth")).alias("leaves")), "trie-owners")
    shares = rows.join(owned.withColumnRenamed("conv", "conv_id"), "conv_id", "left").fillna(0, ["owned", "leaves"])
    below = _rolled_up(shares.withColumnsRenamed({"owned": "_owned", "leaves": "_leaves"}),
                       "sum(_owned) AS all_owned, sum(_leaves) AS n_leaves").select("id1", "id2", "all_owned", "n_leaves")
    first = rows.filter("block = 0").select(F.col("conv_id").alias("conv"), F.col("words").alias("first_words"))
    children = nodes.filter("depth > 0").groupBy(F.col("up1").alias("id1"), F.col("up2").alias("id2")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("id1").alias("up1"), F.col("id2").alias("up2"), F.col("conv").alias("parent_conv_id"))
    members = F.col("all_words") - F.col("n_convs") * F.col("above")
    once = F.col("all_owned") - F.col("owned") + F.col("first_words") - F.col("above")
    ends = rows.filter("end1 IS NOT NULL").select(F.col("end1").alias("id1"), F.col("end2").alias("id2"), "conv_id")
    node = ["id1", "id2"]
    return (nodes.join(below, node).join(owned.drop("leaves"), "conv").join(first, "conv").join(children, node, "left")
            .join(_id_lists(ends), node, "left").join(parents, ["up1", "up2"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    (members - once).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
