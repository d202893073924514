import random

from groundwork.operators import components
from groundwork.operators.components import connected_components


def _labels(spark, edges, nodes):
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    return {r.node: r.component for r in connected_components(e, n).collect()}


def test_long_shuffled_chain_ends_in_one_component(spark):
    names = list(range(3000))
    random.Random(5).shuffle(names)
    assert set(_labels(spark, list(zip(names, names[1:])), names).values()) == {0}


def test_matches_a_plain_search_on_random_graphs(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(None, 1), (4, 4)]
    want = {x: x for x in range(300)}
    for _ in range(300):
        for a, b in edges:
            if a is not None:
                want[a] = want[b] = min(want[a], want[b])
    assert _labels(spark, edges, [*range(300), 3]) == want


def test_no_edges(spark):
    assert _labels(spark, [], [2, 1]) == {1: 1, 2: 2}


def test_long_names_stay_out_of_the_rounds(spark, monkeypatch):
    kinds, plain = [], components._pull

    def pull(edges, node, neighbour):
        kinds.append(dict(edges.dtypes)[node])
        return plain(edges, node, neighbour)

    monkeypatch.setattr(components, "_pull", pull)
    names = ["é" * 40, "b" * 40, "Z" * 40, "a" * 40, "lone"]
    edges = spark.createDataFrame([(names[0], names[1]), (names[1], names[2]), (names[3], None),
                                   (names[3], "apart")], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    found = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert found == {names[0]: names[2], names[1]: names[2], names[2]: names[2],
                     names[3]: names[3], "lone": "lone"}
    assert set(kinds) == {"bigint"}
