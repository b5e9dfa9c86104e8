"""Whitening, manifest and sharding against brute-force versions, on small made-up rows with odd ones among them."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import manifest, sharding, whitening

VECTORS = "vec_id long, embedding array<double>, width int, i string, total string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    mix = draw.normal(size=(6, 6))
    return {k: (draw.normal(size=6) @ mix).tolist() for k in range(300)}


def test_whitened_embeddings_have_unit_covariance_and_exact_deviations(spark, vectors):
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6, [1.0, 2.0]]
    rows = [(k, v, 1, "x", "y") for k, v in vectors.items()] + [(1000 + k, v, 1, "x", "y") for k, v in enumerate(odd)] + [(7, vectors[7], 1, "x", "y")]
    frame = spark.createDataFrame(rows, VECTORS).repartition(5)
    model = whitening.fit(frame, components=4)
    x = np.floor(np.array([*vectors.values(), vectors[7]]) * 64).astype(int) + 1000000
    n, sums = len(x), x.sum(axis=0)
    assert model.n == n
    centred = x - sums / n
    values = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    assert np.allclose(model.variances, values[:4]) and np.allclose(model.explained, values[:4] / values.sum())
    got = sorted(whitening.whiten(frame, model).collect())
    assert [r.vec_id for r in got] == sorted([*vectors, 7])
    order = np.argsort([*vectors, 7], kind="stable")
    assert [int(r.deviation) for r in got] == ((n * x - sums) ** 2).sum(axis=1)[order].tolist()
    whitened = np.array([r.whitened for r in got])
    assert np.abs(whitened.T @ whitened / n - np.eye(4)).max() < 1e-9 and whitening.identity_error(frame, model) < 1e-9
    assert np.allclose(np.abs(whitened), np.abs(centred[order] @ model.directions / np.sqrt(model.variances)))


def test_cross_products_are_exact_for_small_and_very_large_entries():
    draw = random.Random(2)
    for reach in (0, 3, 1 << 12, 1 << 40):
        values = np.array([[draw.randint(-reach, reach) for _ in range(5)] for _ in range(130)])
        ones = np.c_[values, np.ones(130, int)].astype(object)
        assert (whitening.cross_products(values) == ones.T @ ones).all()


def test_whitening_without_usable_vectors_or_without_variance(spark):
    assert whitening.fit(spark.createDataFrame([], VECTORS)) is None
    same = spark.createDataFrame([(k, [0.5, float(k), 0.25], 1, "", "") for k in range(3)], VECTORS)
    model = whitening.fit(same)
    rows = whitening.whiten(same, model).collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in rows)


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_proofs(leaves):
    """Root and the siblings of every leaf by level, by walking whole levels."""
    proofs, where, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            run = nodes[at - at % 16 : at - at % 16 + 16]
            proofs[leaf].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        where = [at // 16 for at in where]
        nodes = [digest(nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_manifest_equals_trees_built_level_by_level(spark):
    draw = random.Random(3)
    source = lambda k: "hot" if k % 3 else draw.choice([None, "", "é", "z", *(f"site{n}" for n in range(300))])
    rows = [(k, source(k), draw.choice(["Some Text", "", None, "plain", "Ü"]), "row", "place") for k in range(9000)] + [(None, "hot", "no id", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, row string, place string").repartition(4)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = {r.doc_id: r for r in manifest.prove(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof")))
           .withColumn("wrong", manifest.fold(F.sha2("leaf", 256), F.col("proof"))).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for doc_id, src, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees[src].append((doc_id, digest([value(doc_id), value(src), value(text)])))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree_proofs([leaf for _, leaf in trees[s]]) for s in names}
    root, above = tree_proofs([built[s][0] for s in names])
    assert len(got) == len(rows)
    for s, onward in zip(names, above):
        subroot, proofs = built[s]
        for (doc_id, leaf), proof in zip(trees[s], proofs):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root) and r.wrong != root
            assert [(p.before, p.after) for p in r.proof] == proof + onward
            assert r.source == s and r.row is not None and r.place is not None


def test_manifest_of_small_tables(spark):
    schema = "doc_id long, source string, leaf string"
    assert manifest.prove(spark.createDataFrame([], schema)).count() == 0
    alone = manifest.prove(spark.createDataFrame([(1, None, "a")], schema)).first()
    assert (alone.subroot, alone.root, alone.proof) == ("a", "a", [])
    twice = manifest.prove(spark.createDataFrame([(1, "s", "a")] * 2, schema)).collect()
    assert len(twice) == 2 and {r.root for r in twice} == {digest("aa")}


def plain_best_fit(sizes, capacity):
    """Each group by falling size into the fullest shard that still takes it; returns the fill of every shard."""
    shards = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k, used in enumerate(shards) if used + size <= capacity]
        if fitting:
            shards[max(fitting, key=lambda k: shards[k])] += size
        else:
            shards.append(size)
    return sorted(shards)


def test_placing_by_size_equals_placing_each_group():
    draw = random.Random(6)
    for _ in range(60):
        sizes = [draw.choice([draw.randint(1, 9), draw.randint(1, 60), 130]) for _ in range(draw.randint(1, 400))]
        groups = sorted(Counter(sizes).items(), reverse=True)
        filled = defaultdict(int)
        for size, first, last, shard in sharding.best_fit_decreasing(groups, 100):
            filled[shard] += size * (last - first + 1)
        assert sorted(filled.values()) == plain_best_fit(sizes, 100)


def test_room_tree_finds_the_tightest_shard():
    draw, tree, plain = random.Random(7), sharding.RoomTree(), []
    for shard in range(6000):
        tree.put(room := draw.randint(0, 5000), shard)
        plain.append((room, shard))
        if shard % 3 == 2:
            size = draw.randint(0, 5500)
            best = min((p for p in plain if p[0] >= size), default=None)
            assert tree.take_tightest(size) == best
            if best:
                plain.remove(best)


def test_documents_fill_shards_evenly_and_copies_stay_together(spark):
    draw = random.Random(8)
    texts = ["x" * draw.randint(0, 300) + str(draw.random()) for _ in range(3000)] + ["copied é"] * 900 + [None, "", ""]
    docs = spark.createDataFrame([(k, t, 3, 4) for k, t in enumerate(texts)] + [(None, "no id", 3, 4), (5, texts[5], 3, 4)], "doc_id long, text string, shard int, slot int")
    rows = sharding.place_documents(docs.repartition(6), shards=24).collect()
    assert len(rows) == len(texts) + 2
    text_of = {**dict(enumerate(texts)), None: "no id"}
    filled, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        content = (text_of[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 8, zlib.crc32(content))
        filled[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[content].add(r.shard)
    assert sorted(filled) == list(range(24)) and max(filled.values()) <= 1.01 * min(filled.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_shards_of_fixed_capacity_and_odd_tables(spark):
    docs = spark.createDataFrame([(k, "y" * 20 + str(k)) for k in range(40)] + [(100, "z" * 500)], "doc_id long, text string")
    filled = Counter()
    for r in sharding.place_documents(docs, capacity=100).collect():
        filled[r.shard] += r.size
    assert len(filled) == 15 and sorted(filled.values())[-2] <= 100
    assert sharding.place_documents(docs.limit(0)).count() == 0
