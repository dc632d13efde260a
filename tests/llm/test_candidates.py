"""Links within blocks of candidates."""

import numpy as np
import pyarrow as pa

from tillroll.llm import candidates
from tillroll.llm.line_dedup import line_sets


def test_small_blocks_share_products_and_give_the_links_of_each(monkeypatch):
    random, products = np.random.default_rng(5), []
    leader = np.sort(np.append(random.integers(0, 600, 1_800), np.full(200, 600)))
    # Texts of a few kinds with small changes, made up for the test.
    texts = [f"{'abcdefg'[kind] * 3} one line of words of kind {kind} that ends in {end}"
             for kind, end in zip(random.integers(0, 7, 2_000), random.integers(0, 30, 2_000), strict=True)]
    rows = pa.record_batch({"leader": leader, "low": leader * 0, "high": leader * 0, "id": np.arange(2_000), "text": texts})

    want, sets = set(), list(line_sets(rows["text"]))
    for number in np.unique(leader):
        lowest = {int(x): int(x) for x in np.flatnonzero(leader == number)}
        pairs = [(x, y) for x in lowest for y in lowest if x < y]
        pairs = [(x, y) for x, y in pairs if 5 * len(np.intersect1d(sets[x], sets[y])) >= 4 * len(np.union1d(sets[x], sets[y]))]
        for _ in lowest:
            before = dict(lowest)
            for x, y in pairs:
                lowest[x] = lowest[y] = min(lowest[x], lowest[y])
            if before == lowest:
                break
        want |= {(x, low) for x, low in lowest.items() if low < x}

    whole = candidates.shared_counts
    monkeypatch.setattr(candidates, "shared_counts", lambda sets: products.append(len(sets)) or whole(sets))
    batches = [rows.slice(start, 333) for start in range(0, 2_000, 333)]
    found = pa.Table.from_batches(candidates._sorted_links(iter([rows.slice(0, 0), *batches]), 80, line_sets))
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)) == want
    assert len(want) > 100
    assert len(products) < 60
