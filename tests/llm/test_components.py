import random

import pytest

from strata.llm import components


@pytest.fixture
def written(monkeypatch):
    """Names of the tables that a search for components writes."""
    names = []
    store = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: names.append(name) or store(df, name))
    return names


def smallest_reachable(edges):
    found = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in found:
        for a, b in edges:
            if a != b:
                found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(200 + i, 201 + i) for i in range(30)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == sorted(smallest_reachable(edges).items())


def test_finished_components_are_not_worked_on_again(spark, written):
    edges = [(1, 2), (3, 1), (9, 8), (8, 9), (1, 1)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    assert written == ["edges"]
