"""Vector search, vector codes and the conversation trie against plain Python. All vectors and chat turns are made up."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import conversation_trie, top_products, vector_codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, ids string"


def embeddings(spark, rows):
    """Vectors with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA).repartition(5)


def clustered(n, seed, size=16):
    """Vectors around a few centres, with copies, ties and odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size)) * 4
    rows = [(i, (centres[i % 5] + rng.normal(size=size) * 0.05).tolist(), i % 3 or None) for i in range(n)]
    rows += [(n + i, rows[7][1], 1) for i in range(60)]
    rows += [(2 * n + i, [1.0] * size, 2) for i in range(20)]
    rows += [(3 * n, None, 1), (3 * n + 1, [float("nan")] * size, 1), (3 * n + 2, [float("inf"), *[0.0] * (size - 1)], 1)]
    rows += [(3 * n + 3, [None, *[0.0] * (size - 1)], 1), (3 * n + 4, [1.0], 1), (3 * n + 5, [], 1), (3 * n + 6, [3e38] * size, 1)]
    return rows


def usable(rows, scale, size=16):
    return [
        (i, [math.floor(scale * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e30 for x in v)
    ]


@pytest.mark.parametrize("bits", [3, 26, 29])
def test_products_are_exact(bits):
    rng = np.random.default_rng(bits)
    a, b = (rng.integers(-(2**bits), 2**bits, (n, 24)) for n in (40, 30))
    assert (vectors.exact_products(a, b) == a @ b.T).all()
    assert (vectors.exact_products(a[:0], b) == a[:0] @ b.T).all()


def test_top_products_equal_brute_force(spark):
    rows = clustered(900, 1)
    got = top_products.top_products(embeddings(spark, rows + rows[:40]), F.col("vec_id") % 9 == 0).collect()
    kept = usable(rows, top_products.SCALE)
    ids, whole = np.array([i for i, *_ in kept]), np.array([v for _, v, _ in kept])
    want = set()
    for i, v in zip(ids, whole, strict=True):
        if i % 9 == 0:
            scores = whole @ v
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:10]
            want |= {(i, rank, ids[k], scores[k]) for rank, k in enumerate(order, 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_leaves_out_rings_that_are_too_far(spark):
    kept = usable(clustered(900, 2)[:900], 1024)
    whole = np.array([v for _, v, _ in kept])
    rows = [(i, np.array(v, np.int32).tobytes(), flag) for i, v, _ in kept for flag in ([False, True] if i == 5 else [False])]
    pivots = whole[:5]
    rings = top_products.ring_table(spark.createDataFrame(rows, "id long, whole binary, is_query boolean"), pivots)
    reach = np.array([np.sqrt((whole[p::5] ** 2).sum(1).max()) for p in range(5)])
    row = top_products.query_batches(rings.where("n_queries > 0"), pivots, reach, 10).first()
    searched = sum(r.low <= row.far[r.pivot] and r.high >= row.near[r.pivot] for r in rings.collect())
    assert searched < rings.count()


def test_few_or_no_vectors(spark):
    three = [(0, [1.0, 0.0], None), (1, [0.5, -0.5], 3), (2, [0.5, -0.5], 3)]
    got = top_products.top_products(embeddings(spark, three), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1024 * 512), (0, 2, 2, 1024 * 512)]
    codes = vector_codes.vector_codes(embeddings(spark, three), parts=2).collect()
    assert {(r.vec_id, r.code, r.error) for r in codes} == {(0, "0000", 0), (1, "0101", 0), (2, "0101", 0)}
    for rows in ([], [(1, None, 1)]):
        assert top_products.top_products(embeddings(spark, rows), F.lit(True)).count() == 0
        assert vector_codes.vector_codes(embeddings(spark, rows)).count() == 0


def test_codes_equal_plain_python(spark):
    rows = clustered(300, 3)
    kept = sorted(usable(rows, vector_codes.SCALE))

    def distance(x, y):
        return sum((a - b) ** 2 for a, b in zip(x, y, strict=True))

    def nearest(x, book):
        return min(range(len(book)), key=lambda k: (distance(x, book[k]), k))

    parts = {i: [v[p : p + 2] for p in range(0, 16, 2)] for i, v, _ in kept}
    books = [[parts[i][p] for i, *_ in kept[:16]] for p in range(8)]
    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for cut in parts.values():
                members[nearest(cut[p], book)].append(cut[p])
            for k, near in members.items():
                book[k] = [sum(column) // len(near) for column in zip(*near, strict=True)]
    codes = {i: [nearest(x, book) for x, book in zip(cut, books, strict=True)] for i, cut in parts.items()}
    errors = {i: sum(distance(parts[i][p], books[p][k]) for p, k in enumerate(code)) for i, code in codes.items()}
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += errors[i]
    name = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(i, bytes(codes[i]).hex(), errors[i], by_label[label], name) for i, _, label in kept}
    got = vector_codes.vector_codes(embeddings(spark, rows)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def trie_by_hand(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        here, under = members[prefix], below[prefix]
        leaves[prefix] = sum(leaves[c] for c in under) or 1
        saved[prefix] = sum(saved[c] for c in under) + (len(here) - 1) * len(prefix[-1][1].encode() if prefix else b"")
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((min(here), len(prefix), parent, len(here), len(under), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_plain_python(spark):
    rng = np.random.default_rng(4)
    told = [("user", "hi"), ("bot", "héllo"), (None, "hi"), ("user", None), ("user:", "a"), ("user", ":a")]
    conversations = {int(c): [told[k] for k in rng.integers(0, len(told), rng.integers(1, 6))] for c in rng.permutation(400)}
    conversations |= {1000 + c: [told[0]] * (c % 23) for c in range(60)}  # one long path, shared to different depths
    conversations[5000] = [("user", "x" * 100_000)] * 70
    rows = [
        (c, None if n == 0 else n, role, text, "extra", 1)
        for c, turns in conversations.items() for n, (role, text) in enumerate(turns)
    ]
    schema = "conv_id long, turn long, role string, text string, name string, level int"
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "", 1)], schema).repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = conversation_trie.prefix_trie(table, ids).collect()
    want = trie_by_hand({c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_trie_of_nothing_and_of_silence(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(table).count() == 0
    got = conversation_trie.prefix_trie(table, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
