"""Connected components, with and without rounds before one task connects the rest."""

from __future__ import annotations

import pytest

from shelfcast.llm import components


@pytest.mark.parametrize("block", [0, 3, 100])
def test_smallest_reachable_node(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK", block)
    chain = [(i, i + 1) for i in range(10, 17)]
    edges = [*chain, (5, 30), (31, 5), (5, 31), (40, 40), (-2, 50)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 10 for i in range(10, 18)}, 5: 5, 30: 5, 31: 5, -2: -2, 50: -2}
    assert len(found) == 13
