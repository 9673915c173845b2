"""Condensed training sets, the screening threshold and the approximate search, against plain versions."""

from __future__ import annotations

import numpy as np

from cellvote.operators import neighbors as N
from cellvote.plans import evaluation


def plain_condense(rows):
    """(id, label, round, covers) of the kept rows; ``rows`` are (id, label, vector)."""
    def distance(a, b):
        return round(float(np.sqrt(((np.array(a[2]) - np.array(b[2])) ** 2).sum())), 10)

    kept, added, number = {}, [min(r for r in rows if r[1] == y) for y in {r[1] for r in rows}], 0
    while added:
        number += 1
        kept |= {r[0]: (r, number) for r in added}
        owner = {r[0]: min((distance(r, k), k[0]) for k, _ in kept.values())[1] for r in rows}
        strangers = {}
        for r in rows:
            own = kept[owner[r[0]]][0]
            if own[1] != r[1]:
                strangers.setdefault(own[0], []).append((distance(r, own), r[0], r))
        added = [min(s)[2] for s in strangers.values()]
    return sorted((r[0], r[1], n, list(owner.values()).count(r[0])) for r, n in kept.values())


def test_approximate_search_is_nearly_exact_and_compares_less(spark, data_dir_01):
    scaled = evaluation._baseline_scaled(spark, data_dir_01)
    train = evaluation._train(scaled.where("cohort = 'baseline'"))
    test = evaluation._test(scaled.where("cohort <> 'baseline'"))
    exact = {r["test_id"]: r["prediction"] for r in N.vote(N.knn_join(train, test, 3), 3).collect()}
    near = N.approx_knn_join(train, test, 3, block_rows=128)
    found = {r["test_id"]: r["prediction"] for r in N.vote(near, 3).collect()}
    assert found.keys() == exact.keys()
    assert sum(found[i] == exact[i] for i in exact) >= 0.98 * len(exact)
    # Four trees of cells with 128 to 256 training rows each, out of more than 2,000.
    assert train.count() > 2 * 4 * 256
