"""Components against a search over small random links, chains and stars."""

import random

import pytest

from tierline.llm.components import components


def smallest_reachable(links):
    lowest = {i: i for pair in links for i in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return {i: low for i, low in lowest.items() if i != low}


@pytest.mark.parametrize("kind", ["random", "chain", "star", "stars of the smallest", "none"])
def test_smallest_id_reachable(spark, kind):
    draw = random.Random(4)
    links = {
        "random": [(draw.randrange(-60, 60), draw.randrange(-60, 60)) for _ in range(70)],
        "chain": [(i, i + 1) for i in range(20)],
        "star": [(9, i) for i in range(20)],
        "stars of the smallest": [(1, 5), (6, 1), (6, 1), (2, 7)],
        "none": [],
    }[kind]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in rows) == sorted(smallest_reachable(links).items())
