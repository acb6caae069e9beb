"""Content model: equivalent SQL for the simple bands, brute force for terms, vectors and rankings."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.operators import content as cb
from basketry.plans import content as pc
from basketry.sources.tables import read_table
from tests import brute
from tests.conftest import data_root
from tests.oracle import assert_same

SQL_CASES = [
    ("price_zscore", pc.price_zscore, pc.PRICE_ZSCORE_SQL),
    ("price_quartile_bins", pc.price_quartile_bins, pc.PRICE_QUARTILE_BINS_SQL),
    ("rating_bins", pc.rating_bins, pc.RATING_BINS_SQL),
    ("category_top_rated", pc.category_top_rated, pc.CATEGORY_TOP_RATED_SQL),
    ("cb_cold_start", pc.cb_cold_start, pc.CB_COLD_START_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_equivalent_sql(spark, folder, name, query, sql):
    d = os.path.join(data_root(), folder)
    assert_same(query(spark, d), d, sql)


@pytest.fixture(scope="module")
def catalogue(spark):
    d = os.path.join(data_root(), "odd")
    return read_table(spark, d, "products"), read_table(spark, d, "interactions"), read_table(spark, d, "users")


def test_text_terms_and_vocabulary(spark, catalogue):
    products = catalogue[0]
    stop = set(cb.default_stop_words())
    want = {}
    for r in products.collect():
        for t, c in brute.terms_of(r.name, r.description, stop).items():
            want[(r.product_id, t)] = c
    terms = cb.text_terms(products)
    got = {(r.product_id, r.term): r.term_count for r in terms.collect()}
    assert got == want
    dfreq, total = Counter(), Counter()
    for (_, t), c in want.items():
        dfreq[t] += 1
        total[t] += c
    kept = sorted([t for t in dfreq if dfreq[t] >= 2], key=lambda t: (-total[t], t))[:100]
    vocab = cb.fit_vocabulary(terms).collect()
    assert sorted(r.term for r in vocab) == sorted(kept)
    assert [r.term for r in sorted(vocab, key=lambda r: r.position)] == sorted(kept)


def test_tfidf_norms_and_values(spark, catalogue):
    products = catalogue[0]
    terms = cb.text_terms(products)
    vocab = cb.fit_vocabulary(terms)
    n = products.count()
    from pyspark.sql import functions as F
    w = cb.tfidf(terms, vocab, products.agg(F.count(F.lit(1)).cast("double").alias("n")))
    dfs = {r.term: r.document_frequency for r in vocab.collect()}
    tc = {(r.product_id, r.term): r.term_count for r in terms.collect() if r.term in dfs}
    raw = defaultdict(dict)
    for (p, t), c in tc.items():
        raw[p][t] = c * brute.idf(n, dfs[t])
    for r in w.collect():
        norm = np.sqrt(sum(v * v for v in raw[r.product_id].values()))
        assert r.tfidf == pytest.approx(raw[r.product_id][r.term] / norm, rel=1e-9)
    sq = defaultdict(float)
    for r in w.collect():
        sq[r.product_id] += r.tfidf ** 2
    assert all(v == pytest.approx(1.0) for v in sq.values())


def test_vectors_profiles_and_rankings(spark, catalogue):
    products, interactions, users = catalogue
    model = cb.build_content_model(products)
    vecs = {r.product_id: np.array(r.features) for r in model.vectors.collect()}
    assert {len(v) for v in vecs.values()} == {model.dim}
    profiles = cb.user_profiles(interactions, model.vectors, model.dim)
    acc = defaultdict(lambda: [0, 0.0, np.zeros(model.dim)])
    for r in interactions.collect():
        if r.user_id is None:
            continue
        w = brute.WEIGHTS.get(r.interaction_type, 1.0)
        a = acc[r.user_id]
        a[0] += 1
        a[1] += w
        if r.product_id in vecs:
            a[2] = a[2] + w * vecs[r.product_id]
    prof = {r.user_id: r for r in profiles.collect()}
    assert set(prof) == set(acc)
    for u, (n, tw, s) in acc.items():
        assert prof[u].total_interactions == n and prof[u].total_weight == tw
        np.testing.assert_allclose(prof[u].features, s / tw, atol=1e-12)

    pids = sorted(vecs)
    mat = np.vstack([vecs[p] for p in pids])
    sims = brute.cosine_matrix(mat, mat)
    want = brute.top_k(pids, pids, sims, 10, exclude_self=True)
    got = defaultdict(list)
    for r in sorted(cb.similar_products(model.vectors, model.dim).collect(), key=lambda r: r["rank"]):
        got[r.product_id].append((r.similar_product_id, r.similarity))
    assert dict(got) == want

    recs = cb.cb_recommend(users, interactions, products, model, profiles, 10, exclude="interacted")
    seen = defaultdict(set)
    for r in interactions.collect():
        if r.user_id and r.product_id:
            seen[r.user_id].add(r.product_id)
    known = {r.user_id for r in users.collect()}
    uids = sorted(u for u in prof if u in known)
    pm = np.vstack([np.array(prof[u].features) for u in uids])
    want = brute.top_k(uids, pids, brute.cosine_matrix(pm, mat), 10, exclude=seen)
    got = defaultdict(list)
    for r in sorted(recs.filter("reason = 'content_based_user_profile'").collect(), key=lambda r: r["rank"]):
        got[r.user_id].append((r.product_id, r.score))
    assert {u: v for u, v in want.items() if v} == dict(got)


def test_scores_do_not_depend_on_blocks(spark, catalogue):
    from pyspark.sql import functions as F

    from basketry.operators.scoring import top_k_scores
    products, interactions, _ = catalogue
    model = cb.build_content_model(products)
    q = model.vectors.select(F.col("product_id").alias("qid"), F.col("features").alias("vec"))
    items = (model.vectors.join(products.select("product_id", "category"), "product_id")
             .select(F.col("product_id").alias("iid"), F.col("features").alias("vec"), F.col("category").alias("grp")))
    for per_group in (False, True):
        runs = [top_k_scores(q, items, 4, dim=model.dim, metric="cosine", exclude_self=True, per_group=per_group,
                             block_rows=rows) for rows in (50_000, 13)]
        results = [sorted(map(tuple, r.collect()), key=str) for r in runs]
        assert results[0] == results[1]
        assert len(results[0]) > 0


def test_profiles_match_weighted_means(spark, catalogue):
    """Every entry of every profile, worked out in NumPy from the stored vectors."""
    products, interactions, _ = catalogue
    model = cb.build_content_model(products)
    vectors = {r.product_id: np.array(r.features) for r in model.vectors.collect()}
    want = {}
    for r in interactions.where("user_id is not null").collect():
        weight = brute.WEIGHTS.get(r.interaction_type, 1.0)
        n, total, features = want.get(r.user_id, (0, 0.0, np.zeros(model.dim)))
        want[r.user_id] = (n + 1, total + weight, features + weight * vectors.get(r.product_id, np.zeros(model.dim)))
    got = {r.user_id: r for r in cb.user_profiles(interactions, model.vectors, model.dim).collect()}
    assert set(got) == set(want)
    for user, (n, total, features) in want.items():
        assert (got[user].total_interactions, got[user].total_weight) == (n, total)
        np.testing.assert_allclose(got[user].features, features / total, atol=1e-12)


def test_evaluation_ranks_users_without_a_row(spark, catalogue):
    """The sample comes from the events, so users missing from the users table count too."""
    products, interactions, _ = catalogue
    model = cb.build_content_model(products)
    profiles = cb.user_profiles(interactions, model.vectors, model.dim)
    events = interactions.where("user_id is not null").select("user_id").distinct()
    got = cb.evaluate_content(interactions, products, model, profiles, sample=10**6).first()
    recs = cb.cb_recommend(events, interactions, products, model, profiles)
    categories = products.where("category is not null").select("product_id", "category")
    want = recs.join(categories, "product_id", "left").agg({"score": "avg"}).first()[0]
    shown = recs.join(categories, "product_id").select("category").distinct().count()
    assert got.sampled_users == events.count() and got.recommendation_coverage == 1.0
    assert got.avg_similarity_score == pytest.approx(want)
    assert got.category_diversity == shown / categories.select("category").distinct().count()


def test_saved_content_model_ranks_the_same(spark, catalogue, scratch):
    from basketry.plans import content as pc
    from basketry.operators.scoring import top_k_scores
    from pyspark.sql import functions as F
    products, interactions, _ = catalogue
    card = pc.train_content_model(spark, products, interactions, scratch).first()
    vectors, profiles, names = pc.load_content_model(spark, scratch)
    assert card.n_features == len(names) == len(vectors.first().features)
    model = cb.build_content_model(products)
    fresh = cb.user_profiles(interactions, model.vectors, model.dim)

    def ranks(v, p):
        q = p.select(F.col("user_id").alias("qid"), F.col("features").alias("vec"))
        i = v.select(F.col("product_id").alias("iid"), F.col("features").alias("vec"))
        return sorted(map(tuple, top_k_scores(q, i, 5, dim=len(names), metric="cosine").collect()), key=str)
    assert ranks(vectors, profiles) == ranks(model.vectors, fresh)


@pytest.mark.parametrize("block", [5, 50_000])
def test_category_pages_match_brute_force(spark, catalogue, monkeypatch, block):
    """Requests of shoppers with and without a profile, anonymous ones, repeats and an unknown category (made up)."""
    from basketry.operators import scoring
    monkeypatch.setattr(scoring.top_k_scores, "__kwdefaults__", scoring.top_k_scores.__kwdefaults__ | {"block_rows": block})
    products, interactions, _ = catalogue
    model = cb.build_content_model(products)
    profiles = cb.user_profiles(interactions, model.vectors, model.dim)
    rows = products.collect()
    names = sorted({r.category for r in rows if r.category})
    some = [r.user_id for r in profiles.orderBy("user_id").limit(12).collect()]
    asked = [(u, c) for i, u in enumerate(some) for c in names[i % 3::3]] + [(None, names[0]), (None, names[0]), ("new", names[1]),
                                                                             ("new", "No such"), (some[0], None), (some[0], names[0])]
    got = cb.category_page_recommend(spark.createDataFrame(asked, "user_id string, category string"), products, model, profiles, 4).collect()
    lists = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        lists.setdefault((r.user_id, r.category), []).append((r.product_id, r.score))
    vectors = {r.product_id: np.array(r.features) for r in model.vectors.collect()}
    own = {r.user_id: np.array(r.features) for r in profiles.collect()}
    for user, category in {a for a in asked if a[1] in names}:
        inside = [r for r in rows if r.category == category]
        if user in own:
            sims = brute.cosine_matrix(own[user][None], np.array([vectors[r.product_id] for r in inside]))
            want = brute.top_k([user], [r.product_id for r in inside], sims, 4)[user]
        else:
            want = sorted(((r.product_id, r.rating / 5) for r in inside if r.rating is not None), key=lambda x: (-x[1], x[0]))[:4]
        assert lists.pop((user, category)) == want
    assert not lists


def test_profiles_send_each_product_once_per_block(spark, monkeypatch):
    """Profiles over many pieces: unknown and null products weigh as zeros, and no vector is sent per event."""
    from basketry.operators import svd
    monkeypatch.setattr(svd, "PIECE_CELLS", 10)
    sent, multiply = [], cb.multiply_sparse
    monkeypatch.setattr(cb, "multiply_sparse", lambda blocks, *rest: sent.append(blocks.needs.count()) or multiply(blocks, *rest))
    vectors = spark.createDataFrame([("a", [1.0, 0.0, 2.0]), ("b", [0.0, 0.0, 0.0]), ("c", [0.0, -4.0, 0.0])], "product_id string, features array<double>")
    events = spark.createDataFrame([(f"u{u}", p, "view") for u in range(200) for p in ("a", "b", "c", "gone", None)] + [("none", None, "purchase")],
                                   "user_id string, product_id string, interaction_type string")
    got = {r["user_id"]: r for r in cb.user_profiles(events, vectors, 3).collect()}
    assert len(got) == 201 and got["none"]["features"] == [0.0] * 3 and got["none"]["total_weight"] == 5.0
    assert all(got[f"u{u}"]["features"] == pytest.approx([0.2, -0.8, 0.4]) and got[f"u{u}"]["total_interactions"] == 5 for u in range(200))
    assert sent[0] <= 4 * svd.BLOCKS
