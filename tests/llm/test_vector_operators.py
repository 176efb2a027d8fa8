"""Vector operators against brute force, on small made-up vectors with copies, ties and unusable rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from promolens.llm import clustering, nearest, negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string, `a.b` int"
SIZE = 8


def made_up_rows():
    """Random directions, near and exact copies, a third of all rows alike, and vectors that can't be used."""
    draw = np.random.default_rng(3)
    made = draw.normal(size=(400, SIZE))
    made[50:90] = made[:40] + draw.normal(scale=0.05, size=(40, SIZE))
    made[200:330] = made[7]
    made[390:395] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 4)), "k", 1) for i, v in enumerate(made.astype(np.float32))]
    odd = [None, [], [1.0, None] * 4, [float("nan")] * SIZE, [float("inf")] + [0.0] * 7, [3.0, -1.0], [1e30, -1e30] * 4]
    rows += [(500 + 10 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return rows + [(600, made[3].tolist(), None, "k", 1), (None, made[3].tolist(), 1, "k", 1)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(vector, scale):
    return [int(max(-vectors.LARGEST, min(vectors.LARGEST, np.floor(np.float64(np.float32(x)) * scale)))) for x in vector]


def usable_rows(scale=256):
    for key, vector, label, *_ in made_up_rows():
        if key is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            yield key, whole(vector, scale), label


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(query, others):
    return sorted((-product(query[1], o[1]), o[0], o[2]) for o in others if o[0] != query[0])


@pytest.fixture()
def small_cells(monkeypatch):
    """Many small blocks and cells, so that answers come together from several tasks."""
    monkeypatch.setattr(vectors, "QUERY_BYTES", 600)
    monkeypatch.setattr(vectors, "REGION_BYTES", 1500)


def test_nearest_vectors(rows, empty, small_cells):
    known = list(usable_rows())
    expected = {
        (q[0], i + 1, key, -score) for q in known if q[0] % 10 == 0 for i, (score, key, _) in enumerate(ranked(q, known)[:5])
    }
    asked = rows.where("vec_id % 10 = 0")
    found = nearest.nearest_vectors(rows, asked.union(asked), segments=(2, 4))
    assert found.columns == ["query", "rank", "key", "score"]
    got = found.collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert nearest.nearest_vectors(rows.where("vec_id in (1, 2)"), rows.where("vec_id = 1")).count() == 1
    assert nearest.nearest_vectors(empty, empty).count() == 0
    assert nearest.nearest_vectors(rows, empty).count() == 0


def test_segment_bound_is_never_below_the_score():
    draw = np.random.default_rng(5)
    a, b = draw.integers(-500, 500, (30, 21)), draw.integers(-500, 500, (40, 21))
    scores, least = a @ b.T, None
    for segments in (1, 3, 21):
        bound = nearest.segment_statistics(a, segments) @ nearest.segment_statistics(b, segments).T
        assert (bound >= scores - 1).all()
        assert least is None or bound.mean() <= least
        least = bound.mean()


def test_candidates_below_the_bound_are_not_compared(monkeypatch):
    near = np.repeat(np.eye(16, dtype=np.int32) * 100, 300, axis=0)
    block = vectors.Block(np.arange(len(near)), near, [])
    compared = []
    plain = vectors.products
    monkeypatch.setattr(nearest, "products", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    list(nearest._search(vectors.Block(np.array([-1]), near[:1], []), block, 5, (4, 16), step=256))
    assert sum(compared) < len(near) / 4


def test_hard_negatives(rows, empty, small_cells):
    known = [r for r in usable_rows() if r[2] is not None]
    expected = set()
    for anchor in (r for r in known if r[0] % 20 == 0):
        order = ranked(anchor, known)
        for score, positive, _ in [o for o in order if o[2] == anchor[2]][:3]:
            band = [o for o in order if o[2] != anchor[2] and -70 * score <= -100 * o[0] <= -95 * score]
            expected |= {(anchor[0], positive, i + 1, key, -score, -s) for i, (s, key, _) in enumerate(band[:4])}
    anchors = rows.where("vec_id % 20 = 0")
    found = negatives.hard_negatives(rows, anchors.union(anchors), positives=3, negatives=4, low=70, high=95)
    assert found.columns == ["anchor", "positive", "rank", "negative", "positive_score", "negative_score"]
    got = found.collect()
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected
    assert negatives.hard_negatives(empty, empty).count() == 0
    assert negatives.hard_negatives(rows.where("label = 1"), anchors).where("anchor is null").count() == 0


def test_a_member_stops_where_its_list_is_certified(monkeypatch):
    draw = np.random.default_rng(9)
    rows = (draw.normal(size=(20_000, 4)) * 100).astype(np.int32)
    anchors = rows[:3] * 5
    seen = []
    plain = vectors.products
    monkeypatch.setattr(negatives, "products", lambda a, b: seen.append(len(a) * len(b)) or plain(a, b))
    label = np.zeros((len(rows), 1), np.int64)
    list(negatives._positives(vectors.Block(np.arange(3), anchors, [label[:3]]), vectors.Block(np.arange(len(rows)), rows, [label]), 5))
    assert sum(seen) < 3 * len(rows) / 2


def plain_clusters(known, clusters, rounds):
    first = sorted(known, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[0]))[:clusters]
    centroids = [r[1] for r in first]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector, _ in known:
            members[assign(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {key: (*assign(vector), centroids[assign(vector)[1]]) for key, vector, _ in known}


@pytest.mark.parametrize("clusters", [1, 9, 40])
def test_clusters(rows, clusters):
    known = [r for r in usable_rows(64) if len(r[1]) == SIZE]
    expected = plain_clusters(known, clusters, 3)
    got = clustering.cluster_vectors(rows, clusters=clusters, components=SIZE).collect()
    assert len(got) == len(known)
    assert {r.key: (r.distance, r.cluster, r.centroid) for r in got} == expected
    inertia = sum(d for d, _, _ in expected.values())
    for r in got:
        assert r.inertia == inertia
        assert r.cluster_inertia == sum(d for d, c, _ in expected.values() if c == r.cluster)


def test_few_and_no_vectors(rows, empty):
    assert clustering.cluster_vectors(empty).count() == 0
    alike = clustering.cluster_vectors(rows.where("vec_id between 200 and 205"), clusters=4, components=SIZE)
    assert {(r.cluster, r.distance) for r in alike.collect()} == {(0, 0)}


def test_tree_opens_few_nodes_for_vectors_near_centroids(monkeypatch):
    centroids = np.arange(64)[:, None] * np.array([[1000, 0]])
    tree = clustering.CentroidTree(centroids)
    cluster, distance = tree.nearest(centroids + 1)
    assert cluster.tolist() == list(range(64)) and set(distance) == {2}
    middle, _ = tree.nearest(np.array([[500, 0], [62500, 3]]))
    assert middle.tolist() == [0, 62]
