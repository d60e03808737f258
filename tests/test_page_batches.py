"""Pages read in batches, on pages made up for the test."""

from __future__ import annotations

import pyarrow as pa

from sourcemill.operators import pages


def test_results_are_packed_every_few_pages():
    """However long a batch is, few results are Python objects at once, and each page keeps its own."""
    alive, most = set(), []

    class Result(dict):
        def __init__(self, number):
            super().__init__(pairs=[{"label": "number", "value": number}], error=None)
            alive.add(id(self))
            most.append(len(alive))

        def __del__(self):
            alive.discard(id(self))

    found = pages.read_pages(pa.array([str(i) for i in range(1000)]), Result, pages.PACKED_PAIRS)
    assert [page["pairs"][0]["value"] for page in found.to_pylist()] == [str(i) for i in range(1000)]
    assert max(most) <= 2 * pages.PACKED_TOGETHER
    assert len(pages.read_pages(pa.array([], pa.string()), Result, pages.PACKED_PAIRS)) == 0
