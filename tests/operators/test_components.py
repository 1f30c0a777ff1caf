"""Tests for connected components against a pure-Python reference that merges sets."""

import random

from sillon.operators.components import connected_components
from tests.builders import frame
from tests.comparison import assert_same_rows


def reference_component_labels(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:])) + [(399, leaf) for leaf in range(300, 399)]
    edges += [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ] + [(900, 900), (399, 300)]
    assert_same_rows(
        connected_components(frame(spark, "a int, b int", edges)),
        reference_component_labels(edges),
    )


def test_ignores_self_loops_and_null_endpoints(spark):
    assert connected_components(
        frame(spark, "a string, b string", [("x", "x"), ("y", None)])
    ).isEmpty()
