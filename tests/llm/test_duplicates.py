"""Near duplicates among documents, lines and vectors against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import lines as line_module
from basketry.llm import minhash
from basketry.llm.graph import components
from basketry.llm.lines import _SECOND, _parities, later_matches, links, remove_repeated_lines
from basketry.llm.minhash import near_duplicates
from basketry.llm.neighbours import near_vectors
from basketry.llm.topk import top_k
from tests.llm.conftest import DOCS, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < width:
        return frozenset({tuple(words)} if words else ())
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def groups(ids: list, linked) -> dict:
    """Smallest id reachable over links."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(rnd, text: str, edits: int) -> str:
    words = text.split()
    for at in rnd.sample(range(len(words)), edits):
        words[at] = prose(rnd, 1, "x")
    return " ".join(words)


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 150), (150, 170)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 150, 150: 150, 170: 150}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("forest", [True, False])
def test_near_duplicates_equal_brute_force(spark, rnd, monkeypatch, forest):
    """Also where the forest proposes nothing, as for links it misses in large families."""
    if not forest:
        propose = minhash.forest_candidates
        monkeypatch.setattr(minhash, "forest_candidates", lambda texts, percent: propose(texts, percent).where("false"))
    rows = odd_rows()
    for family in range(12):
        base = prose(rnd, rnd.choice((6, 60, 200)))
        rows += [(family * 50 + i, base if i % 4 == 0 else edited(rnd, base, rnd.randint(1, 5)), "en", "s") for i in range(rnd.choice((1, 2, 12)))]
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates(docs, width=3, percent=85).collect()
    sets = {i: runs(t, 3) for i, t, *_ in rows if i is not None}
    ids = list(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(ids, links)
    assert len(got) == len(rows) and len(links) > 20
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_only_plausible_pairs_are_compared_in_full(spark, rnd, monkeypatch):
    """Texts that share three quarters of their words meet in the forest, but their parities tell them apart."""
    rows = []
    for i in range(20):
        base = prose(rnd, 900 if i % 2 else 120).split()
        rows += [(2 * i, " ".join(base), "en", "s"), (2 * i + 1, " ".join(base[:len(base) * 3 // 4]) + " " + prose(rnd, len(base) // 4), "en", "s")]
    compared, confirm = [], minhash.confirmed
    monkeypatch.setattr(minhash, "confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    assert all(r.kept for r in near_duplicates(spark.createDataFrame(rows, DOCS), width=3, percent=85).collect())
    assert sum(compared) <= 2


def test_rarity_counts_every_document(spark, rnd):
    docs = spark.createDataFrame([(i, "one two three", "en", "s") for i in range(300)], DOCS)
    assert minhash._commonness(docs, 3).max() == 8


def test_repeated_lines_equal_brute_force(spark, rnd):
    shared = [prose(rnd, n) for n in (5, 30, 90, 90)]
    rows = odd_rows()
    for i in range(60):
        lines = [prose(rnd, rnd.randint(1, 80)) for _ in range(3)]
        base = rnd.choice(shared)
        lines.insert(rnd.randint(0, 3), base if rnd.random() < 0.4 or len(base.split()) < 60 else edited(rnd, base, rnd.randint(1, 3)))
        rows.append((i, "\n".join(lines + ["short line"]), "en", "s"))
    docs = spark.createDataFrame(rows, DOCS)
    got = remove_repeated_lines(docs).collect()
    found = [((i, n), runs(line, 5)) for i, t, *_ in rows if i is not None and t is not None for n, line in enumerate(t.split("\n"))]
    gone = {at for at, s in found for other, o in found if s and other < at and 100 * len(s & o) >= 80 * len(s | o)}
    assert len(got) == len(rows) and len(gone) > 20 and got[0].asDict().keys() == {"doc_id", "text", "lang", "source", "removed_lines"}
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        want = [n for i, n in sorted(gone) if i == r.doc_id]
        assert r.removed_lines == want
        if texts[r.doc_id] is not None:
            assert r.text == "\n".join(line for n, line in enumerate(texts[r.doc_id].split("\n")) if n not in want)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_large_line_families_are_compared_in_blocks(spark, rnd, monkeypatch):
    base = prose(rnd, 120)
    docs = spark.createDataFrame([(i, edited(rnd, base, i % 3), "en", "s") for i in range(40)], DOCS)
    want = {r.doc_id: r.removed_lines for r in remove_repeated_lines(docs).collect()}
    monkeypatch.setattr(line_module, "BLOCK", 4)
    assert {r.doc_id: r.removed_lines for r in remove_repeated_lines(docs).collect()} == want
    assert sum(map(len, want.values())) > 20


def test_later_matches_by_filters(rnd):
    sets = []
    for _ in range(120):
        base = sorted(rnd.sample(range(60), rnd.randint(5, 30)))
        sets += [np.array(base), np.array(sorted(set(base) ^ set(rnd.sample(range(60), 2))))]
    first = list(range(len(sets)))
    rnd.shuffle(first)
    got = later_matches(first, sets, 80)
    for i, s in enumerate(sets):
        near = [j for j, o in enumerate(sets) if first[j] < first[i] and 100 * len(np.intersect1d(s, o)) >= 80 * len(np.union1d(s, o))]
        assert got[i] == bool(near)


def _vectors(count: int = 400) -> np.ndarray:
    """Made-up unit vectors in tight and loose clusters, with exact copies."""
    g = np.random.default_rng(5)
    x = g.normal(size=(count, 16))
    for start in range(0, count // 2, 20):
        x[start:start + 20] = x[start] + g.normal(size=(20, 16)) * g.choice([0.0, 0.1, 0.3])
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


ODD_VECTORS = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] + [1.0] * 15), (None, [1.0] * 16)]


@pytest.mark.parametrize("block", [4096, 16])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("basketry.llm.neighbours.LEAF", 64)
    monkeypatch.setattr("basketry.llm.neighbours.BLOCK", block)
    x = _vectors()
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(*r, 2) for r in ODD_VECTORS], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    y = x.astype(float)
    n = np.linalg.norm(y, axis=1)
    linked = y @ y.T >= 0.9 * np.outer(n, n)
    np.fill_diagonal(linked, False)
    want = groups(list(range(len(x))), np.argwhere(linked).tolist())
    assert len(got) == len(x) + len(ODD_VECTORS)
    found = sum(got[i].n_links for i in want)
    assert found >= 0.99 * linked.sum() and all(got[i].n_links <= linked[i].sum() for i in want)
    assert sum(got[i].component_id == want[i] for i in want) >= 0.99 * len(want)
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in ODD_VECTORS)
    assert near_vectors(table.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.topk.BLOCK_VECTORS", 100)
    monkeypatch.setattr("basketry.llm.topk.BLOCK_QUERIES", 7)
    x = _vectors()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD_VECTORS, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()]
    whole = np.vstack([np.floor(64 * x.astype(float)), np.zeros((1, 16))])
    ids = [*range(len(x)), 1002]
    want = []
    for q in range(0, len(x), 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:20]
        want += [(q, rank, ids[i], int(score[i])) for rank, i in enumerate(order, 1)]
    assert got == want
    few = top_k(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3 and top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_links_join_all_similar_lines_and_few_others():
    """One token in all of many sets, as a passage has that many lines share: similar sets stay connected, others apart."""
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(40):
        base = rng.integers(1, 1 << 63, rng.integers(8, 120), dtype=np.uint64)
        for _ in range(rng.integers(1, 6)):
            own = base.copy()
            own[:len(own) // 25] = rng.integers(1, 1 << 63, len(own) // 25, dtype=np.uint64)
            sets.append(own)
    row, token = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
    entries = np.zeros(len(sets), _SECOND)
    entries["token"], entries["key"], entries["size"] = 7, np.arange(len(sets)), [len(x) for x in sets]
    entries["parity"] = _parities(row, token, len(sets))
    found = groups(range(len(sets)), list(zip(*(x.tolist() for x in links(entries, 80)))))
    members = [set(x.tolist()) for x in sets]
    similar = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(members[i] & members[j]) >= 80 * len(members[i] | members[j])]
    assert similar and all(found[i] == found[j] for i, j in similar)
    assert len(set(found.values())) >= 35
