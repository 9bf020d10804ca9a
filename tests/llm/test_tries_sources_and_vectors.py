"""Prefix trie, source divergence and vector search against brute force. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from freshline.llm.prefix_trie import prefix_trie
from freshline.llm.source_divergence import source_divergence
from freshline.llm.vector_search import nearest_neighbours

TURNS = "conv_id long, turn long, role string, text string, depth int"


def trie_by_hand(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: [t[1:] for t in sorted(found)] for c, found in turns.items()}
    nodes = defaultdict(list)
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            nodes[tuple(paths[conv][:d])].append(conv)
    result = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = ",".join(str(c) for c in members if tuple(paths[c]) == path)
        result.append((
            members[0], len(path), nodes[path[:-1]][0] if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in nodes if q) for p in below),
            sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, result))


def test_trie_equals_brute_force_however_it_is_cut(spark):
    pick = random.Random(3)
    texts = ["", "one", "two  words", "trois mots é", None]
    rows = [(c, t if pick.random() > 0.1 else None, pick.choice(["user", "assistant", None]), pick.choice(texts), 9)
            for c in range(-5, 60) for t in range(pick.randint(1, 4))]
    rows += [(c, t, "user", "same", 1) for c in (70, 71, 72) for t in range(40)] + rows[:5]
    turns = spark.createDataFrame(rows, TURNS)
    for shard_turns in (3, 1_000_000):
        assert sorted(str(tuple(r)) for r in prefix_trie(turns, shard_turns=shard_turns).collect()) == trie_by_hand(rows)


def test_trie_of_no_turns(spark):
    empty = spark.createDataFrame([(None, 1, "user", "lost", 1)], TURNS)
    assert prefix_trie(empty).collect() == []
    ids = spark.createDataFrame([(4,), (2,), (2,)], "conv_id long")
    (root,) = prefix_trie(empty, ids).collect()
    assert tuple(root)[:7] == (2, 0, None, 2, 0, 1, 0) and root["ends_sha256"] == hashlib.sha256(b"2,4").hexdigest()


def divergence_by_hand(rows, top, least):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        words = re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = []
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= least]
        of = {source: terms for (other, source), terms in counts.items() if other == lang}
        whole = sum(of.values(), Counter())
        p = {s: [1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept] for s, c in [*of.items(), (None, whole)]}
        apart = lambda a, b: (a - b) ** 2 // b
        for s in of:
            pairs = [(-sum(map(apart, p[s], p[o])), o.encode()) for o in of if o != s]
            terms = [(-apart(a, b), t.encode()) for t, a, b in zip(kept, p[s], p[None]) if of[s][t] and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


def test_divergence_equals_brute_force_however_it_is_cut(spark):
    pick = random.Random(5)
    words = ["Oak", "oak", "Été", "x", "don't", "日本", "a1b", "row", "zz"]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 30))), pick.choice(["en", "fr", None]), f"s{pick.randint(0, 6)}", 1) for _ in range(80)]
    rows += [(None, "en", "silent", 1), ("", "xx", None, 1), ("Only once", "xx", "b", 1), ("row " * 50_000, "en", "long", 1)] + rows[:3]
    documents = spark.createDataFrame(rows, "text string, lang string, source string, p int")
    for cell in ((2, 2), (64, 8192)):
        got = source_divergence(documents, 4, 3, *cell)
        assert sorted(map(tuple, got.collect())) == divergence_by_hand(rows, 4, 3)
    assert source_divergence(documents.limit(0)).collect() == []


VECTORS = "vec_id long, embedding array<float>, score int"


def test_search_finds_nearest_vectors_in_every_shard(spark):
    values = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    values[600:1200] = values[600] + values[600:1200] / 500    # many near copies
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(values)], VECTORS)
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, shard_vectors=400).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    units = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 10):
        scores = units @ units[query]
        scores[query] = -2
        hits += len({v for v, _ in found[query]} & set(np.argsort(-scores)[:5].tolist()))
        assert all(abs(scores[v] - s) < 1e-12 for v, s in found[query])
    assert len(found) == 150 and hits >= 0.95 * 750


def test_search_with_copies_odd_vectors_and_few_candidates(spark):
    same = [(k, [1.0, 2.0], 1) for k in range(20, 0, -1)]
    odd = [(30, None, 1), (40, [0.0, 0.0], 1), (50, [1.0, None], 1), (60, [float("nan"), 1.0], 1), (70, [float("inf"), 1.0], 1),
           (80, [], 1), (100, [1.0, 2.0, 3.0], 1), (110, [1.0, 0.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    got = nearest_neighbours(spark.createDataFrame(same + odd, VECTORS), F.col("vec_id") % 10 == 0, k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [
        (10, 1, 1), (10, 2, 2), (10, 3, 3), (20, 1, 1), (20, 2, 2), (20, 3, 3), (100, 1, 110), (110, 1, 100)]
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).collect() == []
