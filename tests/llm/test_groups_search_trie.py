"""Set joins, ranked search and the prefix trie against plain Python.

All texts and conversations are made up for the tests, odd rows included.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import near_dedup, prefix_trie, search, set_join


def made_up_words(r, n):
    return ["".join(r.choices("abdeilmnorst", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """One text in 150 variants, copies, unrelated texts that share a passage, and odd rows."""
    r = random.Random(7)
    base, passage = made_up_words(r, 60), made_up_words(r, 25)
    found = [" ".join(base)] * 3
    for i in range(150):
        own = list(base)
        for place in r.sample(range(60), r.choice([1, 1, 2, 3, 4, 8])):
            own[place] = made_up_words(r, 1)[0]
        found.append(" ".join(own))
    found += [" ".join(made_up_words(r, 40) + passage) for _ in range(20)]
    nine = made_up_words(r, 10)
    found += [" ".join(nine[:9]), " ".join(nine[:8] + nine[9:]), " ".join(nine[2:] + ["other"])]
    return [*found, None, "", " \n", "Été", "été", "A b", "a B", " ".join(made_up_words(r, 20_000))]


def groups(texts, words, percent):
    sets = []
    for text in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words,percent", [(1, 80), (3, 90), (4, 80)])
@pytest.mark.parametrize("join", [near_dedup.near_duplicates, set_join.similar_sets])
def test_groups_equal_all_pairs(spark, texts, join, words, percent):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = join(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, words, percent)


def test_pages_of_a_cluster_meet(spark, texts, monkeypatch):
    monkeypatch.setattr(set_join, "PAGE_TOKENS", 500)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, level int")
    found = set_join.similar_sets(docs, words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, 3, 90)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "x"), (None, "a b c d e"), (None, None)]
    found = set_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert set_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def ranked(docs, items, best):
    terms = lambda text: Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or ""))
    held = [(key, terms(text)) for key, text in docs if terms(text)]
    total, often = sum(sum(t.values()) for _, t in held), Counter(t for _, own in held for t in own)
    for item in {key for key, _ in items}:
        asked = {t for key, text in items if key == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * often[t] + 1))) for t in asked}
        scores = []
        for key, own in held:
            length = 50 + 50 * sum(own.values()) * len(held) // total
            scores.append((-sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in asked & set(own)), key))
        yield from ((item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0])[:best]))


@pytest.mark.parametrize("queries", [2_000, 3])
def test_search_equals_scoring_everything(spark, texts, monkeypatch, queries):
    monkeypatch.setattr(search, "QUERIES", queries)
    docs = [*enumerate(texts), (500, "word " * 400 + texts[0]), (501, "Ünï-code wörds, 12")]
    items = [(1, texts[0][:90]), (2, texts[-1][:400]), (3, None), (4, "!?"), (5, "ünï CODE wörds"), (5, texts[160]), (6, "word"), (7, "Ünï 12"), (8, "absent")]
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items, "item_id long, text string"), best=7).collect()
    assert sorted(tuple(r) for r in found) == sorted(ranked(docs, items, 7))
    assert search.rank_documents(spark.createDataFrame([], "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_trie_equals_plain_nodes(spark):
    """Made-up chats: shared beginnings, one of 40 turns, copies, NULLs and silent ones."""
    r = random.Random(3)
    say = lambda: (r.choice(["user", "assistant", None]), r.choice(["yes", "no thanks", "", None, "tell me more about it"]))
    long = [say() for _ in range(40)]
    chats = {i: [say() for _ in range(r.randint(1, 4))] for i in range(60)}
    chats |= {100: long, 101: long, 102: long[:17] + [("user", "else")], 103: long[:8], 5000: long[:16], 9000: [], 9001: []}
    turns = spark.createDataFrame([(c, None if i == 0 and c % 2 else i, *t, "x") for c, own in chats.items() for i, t in enumerate(own)]
                                  + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, block string")
    nodes, below = defaultdict(list), defaultdict(list)
    for c, own in chats.items():
        for depth in range(len(own) + 1):
            nodes[tuple((a or "", b or "") for a, b in own[:depth])].append(c)
    for node in nodes:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = Counter(n[:-1] for n in nodes if n)
    want = [(min(own), len(n), min(nodes[n[:-1]]) if n else None, len(own), parents[n], sum(not parents[m] for m in below[n]),
             sum((len(nodes[m]) - 1) * len(m[-1][1].split()) for m in below[n] if m),
             hashlib.sha256(",".join(map(str, sorted(c for c in own if len(chats[c]) == len(n)))).encode()).hexdigest())
            for n, own in nodes.items()]
    found = prefix_trie.prefix_trie(turns.repartition(3), spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    order = lambda row: (row[1], row[0])
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_variants_that_differ_too_much_are_no_open_pairs(spark):
    """Twenty variants of one set that share changes, but too few of them, and a copy of the first with one more."""
    hashes = np.random.default_rng(5).integers(-2**63, 2**63, 1000)
    leading, common, own = hashes[:142], hashes[142:164], hashes[164:].reshape(-1, 22)
    sets = [leading] + [np.concatenate([leading[25:], common, own[i][:21]]) for i in range(20)]
    sets.append(np.append(sets[1], own[30][0]))
    stored = spark.createDataFrame([(i, np.sort(s.view(np.uint64)).view(np.int64).tolist()) for i, s in enumerate(sets)],
                                   "set_id long, shingles array<long>")
    posts = spark.createDataFrame([(0, i, int(i == 0), i) for i in range(len(sets))], "key long, set_id long, met long, group long")
    found = near_dedup._open_pairs(near_dedup._differences(posts, stored, 80), 80)
    assert [tuple(r) for r in found.collect()] == [(1, 21)]
