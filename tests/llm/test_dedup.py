"""Line, passage and near-duplicate removal compared with their plain definitions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm.components import connected_components
from cardrisk.llm.lattice import minimal_vectors, near_duplicate_vectors, nearest_lattice_points
from cardrisk.llm.line_dedup import drop_shared_lines
from cardrisk.llm.simhash import fingerprint, fit_trees, near_duplicate_groups
from cardrisk.llm.substring_dedup import drop_repeated_passages
from tests.llm import brute_force
from tests.llm.texts import SCHEMA, documents, made_up_texts


@pytest.mark.parametrize("seed", [5, 6])
def test_shared_lines(spark, seed):
    rows = made_up_texts(seed)
    found = drop_shared_lines(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == brute_force.without_shared_lines(rows)


@pytest.mark.parametrize("window", [20, 5])
def test_repeated_passages(spark, window):
    rows = made_up_texts()
    found = drop_repeated_passages(documents(spark, rows), window=window).collect()
    expected = brute_force.without_repeated_passages(rows, window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert any(0 < removed < words for words, removed, _ in expected.values())


@pytest.mark.parametrize(("leaf_points", "leaf_rows"), [(500, 20_000), (500, 3), (2, 20_000), (2, 3)])
def test_simhash_groups(spark, leaf_points, leaf_rows):
    rows = made_up_texts()
    found = near_duplicate_groups(documents(spark, rows), leaf_points=leaf_points, leaf_rows=leaf_rows).collect()
    expected = brute_force.simhash_groups(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected
    assert len({root for _, root in expected.values()}) < len(rows) - 5


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_vantage_point_trees_lose_no_close_pair_and_prune_most_leaves(max_bits):
    """Fingerprints that differ by up to ``max_bits``, whichever bits those are, meet in a leaf."""
    draw = np.random.default_rng(3)
    points = draw.integers(0, 1 << 64, 4000, np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, max_bits, replace=False)) for _ in points], np.uint64)
    trees = fit_trees(points[::4], 1 << 20, max_bits, leaf_points=1 << 10)
    met, visits = np.zeros(len(points), bool), 0
    for tree in range(len(trees.masks)):
        a, b = (set(zip(*(x.tolist() for x in trees.leaves(tree, values)))) for values in (points, points ^ flips))
        met[[row for row, _ in a & b]] = True
        visits += len(a)
    assert trees.levels == 10 and met.all()
    assert visits / len(points) / len(trees.masks) < 10  # of 1,024 leaves


@pytest.mark.parametrize("job", [drop_shared_lines, drop_repeated_passages, near_duplicate_groups])
def test_no_documents_and_repeated_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "the same row " * 12), (1, "the same row " * 12), (2, None)]
    assert sorted(r.doc_id for r in job(documents(spark, rows)).collect()) == [1, 1, 2]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *[(5, i) for i in range(6, 40)], (39, 7), (50, 50), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(6, 40)}}


def test_lattice_points_are_the_nearest(spark):
    near = minimal_vectors()
    assert len({tuple(v) for v in near}) == 240 and np.allclose((near**2).sum(axis=1), 2)
    points = np.random.default_rng(1).normal(size=(300, 8)) * 2
    own = nearest_lattice_points(points)
    around = own[:, None] + near
    distance = ((points[:, None] - around) ** 2).sum(axis=2).min(axis=1)
    assert (((points - own) ** 2).sum(axis=1) <= distance + 1e-9).all()


@pytest.mark.parametrize("cell_rows", [5_000, 4])
def test_near_duplicate_vectors(spark, cell_rows):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 16))
    vectors = [*base, *(base[:20] + draw.normal(size=(20, 16)) * 0.05), *(base[0] + draw.normal(size=(12, 16)) * 0.02), base[3], base[3] * 2]
    rows = [(i + 1, [float(np.float32(x)) for x in v], i % 20 % 3) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [0.0] * 16, 1), (203, [float("nan")] * 16, 1), (204, [], 1), (205, rows[0][1], None)]
    rows += [(206, [None] * 16, 1), (207, [1.0, 2.0], 1), (208, [1.0, 2.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=cell_rows)
    usable = [(i, np.array(v, float), label) for i, v, label in rows if i < 200 or i > 206]
    links = [
        (i, j)
        for i, v, a in usable
        for j, w, b in usable
        if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    ]
    root = brute_force.components([r[0] for r in rows], links)
    degree = {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert len(links) > 30
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (degree[i], root[i], root[i] == i) for i in root
    }


def test_fingerprints_take_little_memory_for_each_byte_of_text(spark):
    draw = random.Random(6)
    text = " ".join(draw.choices(["of", "river", "stone", "a", "light", "under"], k=1000))
    texts = pa.array([text] * 400)
    tracemalloc.start()
    try:
        fingerprint(4).func(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * texts.nbytes
