"""Near-duplicate embeddings and nearest neighbours against brute force."""

import numpy as np

from crankset.llm.nearest_vectors import nearest_vectors
from crankset.llm.similar_vectors import least_count, similar_vectors
from tests.conftest import roots_of

VECTORS = "vec_id long, embedding array<double>, label int, score string"
UNUSABLE = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [0.0] * 31]


def made_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(6):
            centre = rng.normal(size=32)
            rows += [(centre + rng.normal(size=32) * width, label) for width in np.linspace(0, 0.3, 20)]
    vectors = [(3 * i, [float(x) for x in v], label, "clash") for i, (v, label) in enumerate(rows)]
    vectors += [(2000 + i, vectors[5][1], 0, None) for i in range(4)]
    return vectors, [(9000 + 50 * i, v, 0, None) for i, v in enumerate(UNUSABLE)]


def test_similar_vectors_match_brute_force(spark):
    vectors, unusable = made_vectors()
    ids = [v[0] for v in vectors]
    units = np.array([v[1] for v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a != b
             and vectors[a][2] is not None and vectors[a][2] == vectors[b][2]]
    roots = roots_of(ids, links)
    got = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(vectors + unusable, VECTORS), block_rows=16).collect()}
    assert len(got) == len(vectors) + len(unusable) and links
    for i in ids:
        assert (got[i].n_links, got[i].component_id) == (sum(a == i for a, _ in links), roots[i])
        assert got[i].kept == (roots[i] == i)
    assert all((got[v[0]].n_links, got[v[0]].component_id) == (0, v[0]) for v in unusable)
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_collision_count_keeps_the_recall():
    assert least_count(10, 1.0, 0.01) == 10
    assert least_count(32, 0.95, 1e-6) < least_count(32, 0.95, 1e-2)


def test_nearest_vectors_rank_by_exact_cosine(spark):
    vectors, unusable = made_vectors()
    table = spark.createDataFrame(vectors + unusable, VECTORS)
    asked = table.where("vec_id % 50 = 0 or vec_id = 2000")
    got = {}
    for r in nearest_vectors(table, asked, block_rows=100).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array([v[0] for v in vectors])
    units = np.array([v[1] for v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = 0
    for query in ids[(ids % 50 == 0) | (ids == 2000)]:
        scores = units @ units[ids == query][0]
        scores[ids == query] = -2
        rows = sorted(got.pop(int(query)))
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(score - scores[ids == i][0]) < 1e-12 for _, i, score in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        found += len({r[1] for r in rows} & set(ids[np.lexsort((ids, -scores.round(12)))[:5]].tolist()))
        if query == 2000:
            assert [r[1] for r in rows][:4] == [15, 2001, 2002, 2003]  # equal vectors, by id
    assert not got and found >= 0.9 * 5 * (1 + (ids % 50 == 0).sum() - (2000 % 50 == 0))


def test_nearest_among_few(spark):
    rows = [(0, [1.0, 0.0], 1, None), (1, [0.0, 1.0], 1, None), (1, [0.0, 1.0], 1, None), (2, [1.0, 1.0, 1.0], 1, None)]
    table = spark.createDataFrame(rows, VECTORS)
    got = nearest_vectors(table, table.where("vec_id = 0")).collect()
    assert [(r.query_id, r.vec_id, r["rank"], r.score) for r in got] == [(0, 1, 1, 0.0)]
    # Few probes find little; the rest comes from a comparison with all.
    vectors, _ = made_vectors()
    table = spark.createDataFrame(vectors, VECTORS)
    got = nearest_vectors(table, table.where("vec_id % 10 = 0"), tables=1, hashes=6, probes=1, block_rows=50)
    assert got.groupBy("query_id").count().where("count != 5").isEmpty() and not got.isEmpty()
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
