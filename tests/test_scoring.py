"""The block scorer against brute force, and how few scores it has to round."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketry.operators import scoring


def _block(g, n_queries: int, n_items: int, dim: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Made-up vectors with repeated items and a query of zeros; some pairs are barred."""
    vectors = np.repeat(g.normal(size=(-(-n_items // 4), dim)), 4, axis=0)[:n_items]
    queries = g.normal(size=(n_queries, dim))
    queries[3] = 0
    ids = [f"i{at:05d}" for at in range(n_items)]
    q = pd.DataFrame({"qid": [f"q{at}" for at in range(n_queries)], "vec": list(queries), "iid": None, "allowed": None, "restricted": False})
    barred = pd.DataFrame({"qid": g.choice(q["qid"], 60), "iid": g.choice(ids[:40], 60), "allowed": None, "restricted": False})
    return pd.concat([q, barred], ignore_index=True), pd.DataFrame({"iid": ids, "vec": list(vectors), "grp": None})


@pytest.mark.parametrize("n_items", [7, 900, 5000])
def test_block_winners_equal_brute_force(monkeypatch, n_items):
    g = np.random.default_rng(3)
    q, items = _block(g, 25, n_items, 12)
    seen = []
    exact = scoring.round_half_up
    monkeypatch.setattr(scoring, "round_half_up", lambda x, *rest: seen.append(x.size) or exact(x, *rest))
    got = scoring._block_fn(10, 12, "dot", False, False)(q, items)
    asked, pairs = q[q["iid"].isna()], q[q["iid"].notna()]
    barred = set(zip(pairs["qid"], pairs["iid"]))
    for qid, vec in zip(asked["qid"], asked["vec"]):
        score = exact(np.vstack(items["vec"]) @ vec)
        want = [items["iid"][i] for i in np.lexsort((items["iid"], -score)) if (qid, items["iid"][i]) not in barred][:10]
        assert list(got[got["qid"] == qid]["iid"]) == want
    # Sorting out by rough scores leaves a few for each query, however many items there are.
    assert sum(seen) <= 25 * 60
