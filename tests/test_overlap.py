"""Common users of items, counted between blocks of items."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from marketframe.functions.overlap import most_shared


def test_most_shared_items_are_found_without_a_row_per_pair(spark):
    rng = random.Random(5)
    seen = {(1, item) for item in range(2000)} | {(rng.randrange(2, 60), int(rng.paretovariate(0.4)) % 2000) for _ in range(6000)}
    items: dict[int, list[int]] = {}
    for user, item in seen:
        items.setdefault(user, []).append(item)
    common = Counter(pair for some in items.values() for pair in permutations(some, 2))
    want: dict[int, list[tuple[int, int]]] = {}
    for (a, b), n in common.items():
        if n >= 2:
            want.setdefault(a, []).append((-n, b))

    pairs = spark.createDataFrame(sorted(seen), "user_id long, script_id long")
    found = most_shared(pairs, "user_id", "script_id", 3, least=2, blocks=4, chunk=100).collect()
    got: dict[int, list[tuple[int, int]]] = {}
    for row in found:
        got.setdefault(row["item"], []).append((-row["common"], row["other"]))
    assert {a: sorted(best)[:3] for a, best in got.items()} == {a: sorted(best)[:3] for a, best in want.items()}
    assert len(found) <= 2000 * 4 * 3 < len(common) / 10
