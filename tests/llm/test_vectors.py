"""Embedding links against all cosines of a small made-up table."""

import time

import numpy as np

from loanlake.llm.vectors import Node, _leaf_pairs, near_equal_vectors

SCHEMA = "vec_id long, embedding array<float>, key int, node string"


def made_up_vectors():
    rng = np.random.default_rng(6)
    rows = [rng.normal(size=8) for _ in range(300)]
    for base in (0, 1, 2):
        rows += [rows[base] + rng.normal(size=8) * 0.25 for _ in range(60)]
    rows += [rows[5]] * 40 + [rows[5] * 3, rows[7] * 1e-30, rows[7] * 1e30]
    return [r.astype(np.float32) for r in rows]


def test_links_and_components_match_all_cosines(spark):
    vectors = made_up_vectors()
    units = np.stack(vectors).astype(float)
    units /= np.abs(units).max(1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosines = units @ units.T
    assert np.abs(cosines - 0.9).min() > 1e-9
    linked = cosines >= 0.9
    label = np.arange(len(vectors))
    while (new := np.where(linked, label, len(label)).min(1)).tolist() != label.tolist():
        label = new
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, 1, "x"), (9001, [0.0] * 8, 1, "x"), (9002, [float("nan")] * 8, 1, "x"), (9003, [None, 1.0], 1, "x"), (9004, [], 1, "x"), (9005, [float("inf")], 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(vectors))} | {i: (0, i, True) for i in range(9000, 9006)}
    for node_rows in (4096, 60):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_equal_vectors(df, 0.9, node_rows).collect()}
        assert got == expected


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0], 1, "x"), (4, [1.0, 2.0], 1, "x"), (4, [1.0, 2.0], 1, "x")], SCHEMA)
    assert sorted(map(str, near_equal_vectors(df).select("vec_id", "n_links", "component_id").collect())) == [
        "Row(vec_id=4, n_links=2, component_id=4)"] * 2 + ["Row(vec_id=None, n_links=2, component_id=4)"]
    assert near_equal_vectors(df.limit(0)).count() == 0


def test_far_vectors_cost_less_than_three_products_of_all_pairs():
    rng = np.random.default_rng(8)
    units = rng.normal(size=(8000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    sides = [Node.build(units, half) for half in np.split(np.arange(8000), 2)]

    def cpu_seconds(work):
        times = []
        for _ in range(3):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    plain = cpu_seconds(lambda: [units[first:first + 512] @ units[4000:].T >= 0.9 for first in range(0, 4000, 512)])
    walked = cpu_seconds(lambda: list(_leaf_pairs(units, *sides, np.sqrt(0.2))))
    assert walked < 2.8 * plain
