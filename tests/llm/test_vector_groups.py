"""Near-duplicate vectors against cosines of all pairs, on small random vectors."""

import numpy as np
import pytest

from blogmart.llm import vector_groups
from blogmart.llm.components import connected_components


def plain_groups(vectors, similarity):
    """Number of links and smallest reachable index of every vector, from all pairs."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= similarity
    np.fill_diagonal(linked, True)
    reach = np.arange(len(vectors))
    while not np.array_equal(further := np.array([reach[row].min() for row in linked]), reach):
        reach = further
    return linked.sum(1) - 1, reach


def random_vectors(size, rows, copies, noise=0.05):
    """Random directions; the first one comes ``copies`` times, with some noise."""
    draw = np.random.default_rng(size)
    vectors = draw.normal(size=(rows, size))
    vectors[:copies] = vectors[0] + noise * draw.normal(size=(copies, size))
    return vectors[draw.permutation(rows)]


@pytest.mark.parametrize("size, noise, similarity", [(3, 0.05, 0.95), (3, 0.3, 0.9), (8, 0.1, 0.95), (3, 0.01, 0.4)])
def test_no_link_is_lost_between_cells_and_blocks(spark, monkeypatch, size, noise, similarity):
    monkeypatch.setattr(vector_groups, "BLOCK_VECTORS", 16)
    vectors = random_vectors(size, 500, 150, noise)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "node bigint, vector array<double>")
    counts, trees = vector_groups.linked_vectors(table, similarity, sample=200, cell_vectors=25)
    links, reach = plain_groups(vectors, similarity)
    found = {row[0]: row[1] for row in counts.groupBy("node").sum("links").collect()}
    assert [found.get(i, 0) for i in range(len(vectors))] == links.tolist()
    roots = {row.node: row.root for row in connected_components(trees).collect()}
    assert [roots.get(i, i) for i in range(len(vectors))] == reach.tolist()
    assert trees.count() < 3 * links.astype(bool).sum() + links.sum() / 10


def test_core_of_close_copies_is_counted_without_comparing():
    vectors = random_vectors(16, 300, 200, noise=0.02)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = vector_groups.spherical_kmeans(units, 10, apart=0.89)
    home, core, _, near = vector_groups.Cells(centres, 0.95).place(units)
    assert core.sum() >= 200 and np.bincount(home[core]).max() >= 200
    assert near.sum() < 350


def test_odd_vectors_and_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(3, [1.0, 0.0], 7), (1, [2.0, 0.0], 7), (1, [2.0, 0.0], 7), (None, [1.0, 0.01], 8), (5, [1.0, 0.0, 0.0], 9),
            (6, None, 1), (7, [], 1), (8, [0.0, 0.0], 1), (9, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [None, 1.0], 1),
            (12, [1e200, 0.0], None), (None, [0.0, 1.0], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, links int")
    found = vector_groups.near_duplicate_vectors(table).select("document.vec_id", "links", "group", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(3, 4, 1, False), (1, 4, 1, True), (1, 4, 1, False), (None, 4, 1, False), (12, 4, 1, False), (None, 0, None, True)]
        + [(i, 0, i, True) for i in range(5, 12)], key=str)
    kept = vector_groups.remove_near_duplicate_vectors(table)
    assert kept.columns == table.columns and kept.count() == 9
    assert vector_groups.near_duplicate_vectors(table.limit(0)).count() == 0
