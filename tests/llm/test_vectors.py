"""Embedding groups and nearest neighbours against all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendspark.llm import neighbours
from lendspark.llm.neighbours import nearest_neighbours
from lendspark.llm.scratch import Scratch
from lendspark.llm.similar import similar_vectors


def made_up_vectors():
    """Random vectors, groups of close copies and of equal ones, and vectors that cannot be compared."""
    rng = np.random.default_rng(6)
    base = rng.standard_normal((300, 16))
    close = np.repeat(base[:6], 12, axis=0) + 0.05 * rng.standard_normal((72, 16))
    vectors = [*np.concatenate([base, close]).astype(np.float32).tolist(), *[base[7].astype(np.float32).tolist()] * 40]
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0]]
    return vectors, odd


@pytest.fixture(scope="module")
def table(spark):
    vectors, odd = made_up_vectors()
    return spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").withColumn(
        "id", F.lit("x"))


def test_groups_equal_all_pairs(spark, table):
    vectors, odd = made_up_vectors()
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.9
    component = np.arange(len(x))
    for _ in range(10):
        component = np.array([component[row].min() for row in links])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect()}
    want = {i: (int(links[i].sum()) - 1, int(c), bool(c == i)) for i, c in enumerate(component)}
    assert got == want | {len(x) + i: (0, len(x) + i, True) for i in range(len(odd))}
    assert similar_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found_in_tables_of_any_size(spark):
    """Made-up pairs just above the threshold, among more and more random vectors."""
    rng = np.random.default_rng(8)
    for count in (2_000, 40_000):
        x = rng.standard_normal((count, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        aside = rng.standard_normal((1000, 64))
        aside -= (aside * x[:1000]).sum(axis=1, keepdims=True) * x[:1000]
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        close = 0.901 * x[:1000] + (1 - 0.901 ** 2) ** 0.5 * aside
        rows = spark.createDataFrame(pa.table({
            "vec_id": np.arange(count + 1000), "embedding": list(np.concatenate([x, close]).astype(np.float32))}))
        found = similar_vectors(rows).where((F.col("vec_id") >= count) & (F.col("component_id") == F.col("vec_id") - count))
        assert found.count() >= 998


def test_groups_of_short_vectors(spark):
    """Learned rotations of two dimensions are all alike, so further tables have to find the pairs that these miss."""
    x = np.random.default_rng(13).standard_normal((4000, 2)).astype(np.float32)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = int((x @ x.T >= 0.9).sum()) - len(x)
    assert 0.999 * links <= similar_vectors(rows).agg(F.sum("n_links")).first()[0] <= links


def test_neighbours_with_ties(spark, table):
    x = np.array(made_up_vectors()[0], float)
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, 20).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, len(x), 10))
    found = 0
    for q, ranks in got.items():
        scores = x @ x[q]
        order = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in ranks.values())
        found += len(set(order) & {i for i, _ in ranks.values()})
    assert found == 20 * len(got)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def check_nearest(spark, x):
    """At least 90 % of the 20 nearest rows of every hundredth row of `x`, by a comparison with all rows, are found."""
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    got = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 100 == 0, 20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    x = x.astype(float)
    right = 0
    for q in range(0, len(x), 100):
        scores = x @ x[q]
        scores[q] = -np.inf
        right += len(got[q] & set(np.argsort(-scores)[:20].tolist()))
    assert set(map(len, got.values())) == {20} and len(got) == len(range(0, len(x), 100))
    assert right >= 0.9 * 20 * len(got)


def test_neighbours_among_random_vectors(spark):
    check_nearest(spark, np.random.default_rng(12).standard_normal((6000, 64)).astype(np.float32))


def test_neighbours_in_a_large_group_of_close_vectors(spark):
    """Made-up unit vectors with pairwise cosines of about 0.999."""
    rng = np.random.default_rng(9)
    x = rng.standard_normal(64) + 0.03 * rng.standard_normal((5000, 64))
    check_nearest(spark, (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32))


def test_neighbours_beside_one_large_component(spark):
    """Made-up unit vectors, one of them with a component of 100."""
    x = np.random.default_rng(10).standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7, 3] = 100
    check_nearest(spark, x.astype(np.float32))


def test_neighbours_in_several_leaves_beside_one_large_component(spark):
    """Made-up unit vectors, too many to be compared at once, one of them with a component of 100."""
    x = np.random.default_rng(11).standard_normal((9000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7, 3] = 100
    check_nearest(spark, x.astype(np.float32))


def test_rows_sent_for_a_vector_do_not_grow_with_the_table(spark, monkeypatch):
    """Made-up vectors: a round of the graph sends each about as often among 18,000 as among 4,500."""
    sent = []
    compared = neighbours._compared

    def counted(rows, keep):
        sent.append(rows.count())
        return compared(rows, keep)

    monkeypatch.setattr(neighbours, "_compared", counted)
    monkeypatch.setattr(neighbours, "ROUNDS", 1)
    most = []
    for count in (4_500, 18_000):
        x = np.random.default_rng(14).standard_normal((count, 8)).astype(np.float32)
        rows = spark.createDataFrame(pa.table({"id": np.arange(count), "vector": list(x)}))
        sent.clear()
        neighbours.neighbour_graph(rows, 40, Scratch(spark, "graph"))
        most.append(sent[1] / count)  # the first rows are those of the trees
    assert most[1] <= 1.2 * most[0]


def test_vectors_of_two_lengths(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 0.1, 0.0])],
        "vec_id long, embedding array<float>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(rows).collect()} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4)}
    got = nearest_neighbours(rows, F.col("vec_id").isin(1, 4)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(1, 1, 2), (1, 2, 3), (4, 1, 5), (4, 2, 6)]
