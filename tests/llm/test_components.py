"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from mooclens.llm.components import components


def plain_roots(links):
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots: dict[int, int] = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting += near[node]
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("kind", ["none", "chain", "star", "random"])
def test_components_equal_a_plain_search(spark, kind):
    draw = random.Random(7)
    links = {"none": [(5, 5)], "chain": [(i, i + 1) for i in range(300)], "star": [(900, i) for i in range(300)],
             "random": [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] * 2}[kind]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.root for row in found} == plain_roots([(a, b) for a, b in links if a != b])
