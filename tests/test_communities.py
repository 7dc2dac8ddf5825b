"""Communities of small graphs that the tests build."""

from itertools import combinations

from blogmart.operators.communities import find_communities


def test_two_cliques_with_a_bridge(spark):
    cliques = [range(1, 6), range(10, 16)]
    edges = [(a, b, 2) for clique in cliques for a, b in combinations(clique, 2)] + [(5, 10, 1), (3, 3, 9)]
    nodes = spark.createDataFrame([(i,) for clique in cliques for i in clique] + [(99,), (99,)], "id long")
    found = find_communities(nodes, spark.createDataFrame(edges, "a long, b long, weight long"))
    expected = {i: clique[0] for clique in cliques for i in clique} | {99: 99}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_without_edges_every_node_stands_alone(spark):
    edges = spark.createDataFrame([], "a long, b long, weight long")
    nodes = spark.createDataFrame([(1,), (2,)], "id long")
    assert sorted(map(tuple, find_communities(nodes, edges).collect())) == [(1, 1), (2, 2)]
    assert find_communities(nodes.limit(0), edges).count() == 0
