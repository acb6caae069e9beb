"""Collaborative filtering: SVD against exact NumPy, SQL for the simple queries, brute force for rankings."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from basketry.operators import collaborative as cf
from basketry.operators.features import user_item_matrix
from basketry.operators.svd import fit_svd
from basketry.plans import collaborative as pcf
from basketry.sources.tables import read_table
from tests import brute
from tests.conftest import data_root
from tests.oracle import assert_same

SQL_CASES = [
    ("matrix_stats", pcf.matrix_stats, pcf.MATRIX_STATS_SQL),
    ("index_ids", pcf.index_ids, pcf.INDEX_IDS_SQL),
    ("holdout_split", pcf.holdout_split, pcf.HOLDOUT_SPLIT_SQL),
    ("model_coverage", pcf.model_coverage, pcf.MODEL_COVERAGE_SQL),
    ("cf_cold_start", pcf.cf_cold_start, pcf.CF_COLD_START_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_equivalent_sql(spark, folder, name, query, sql):
    d = os.path.join(data_root(), folder)
    assert_same(query(spark, d), d, sql)


@pytest.fixture(scope="module")
def fitted(spark):
    d = os.path.join(data_root(), "odd")
    users, inter, prod = (read_table(spark, d, t) for t in ("users", "interactions", "products"))
    cells = user_item_matrix(inter).select("user_id", "product_id", "interaction_score")
    return users, inter, prod, cells, fit_svd(cells, 50)


def _dense(cells):
    pdf = cells.toPandas()
    us, its = sorted(pdf.user_id.unique()), sorted(pdf.product_id.unique())
    x = np.zeros((len(us), len(its)))
    x[pdf.user_id.map({u: i for i, u in enumerate(us)}), pdf.product_id.map({p: i for i, p in enumerate(its)})] = \
        pdf.interaction_score
    return us, its, x


def test_svd_matches_exact_decomposition(fitted):
    _, _, _, cells, model = fitted
    us, its, x = _dense(cells)
    k = min(50, *x.shape)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    np.testing.assert_allclose(model.singular_values[:10], s[:10], rtol=1e-6)
    v = np.vstack([r.factors for r in sorted(model.item_factors.collect(), key=lambda r: r.product_id)])
    u = {r.user_id: np.array(r.factors) for r in model.user_factors.collect()}
    np.testing.assert_allclose(v.T @ v, np.eye(k), atol=1e-8)
    np.testing.assert_allclose(np.vstack([u[i] for i in us]), x @ v, atol=1e-8)
    exact = x @ vt[:k].T @ vt[:k]
    approx = x @ v @ v.T
    err_exact, err = np.linalg.norm(x - exact), np.linalg.norm(x - approx)
    assert err <= err_exact * 1.01
    ev = cf.explained_variance(cells, model.user_factors, model.rank).first()[0]
    uf = x @ vt[:k].T
    assert ev == pytest.approx(uf.var(axis=0).sum() / x.var(axis=0).sum(), rel=0.02)


def test_rankings_match_brute_force(spark, fitted):
    users, inter, prod, cells, model = fitted
    u = {r.user_id: np.array(r.factors) for r in model.user_factors.collect()}
    v = {r.product_id: np.array(r.factors) for r in model.item_factors.collect()}
    catalogue = {r.product_id for r in prod.collect()}
    known = {r.user_id for r in users.collect()}
    uids = sorted(x for x in u if x in known)
    pids = sorted(p for p in v if p in catalogue)
    um, vm = np.vstack([u[x] for x in uids]), np.vstack([v[p] for p in pids])
    want = brute.top_k(uids, pids, um @ vm.T, 10)
    got = defaultdict(list)
    for r in sorted(cf.cf_recommend(users, inter, prod, model).filter("reason = 'collaborative_filtering'").collect(),
                    key=lambda r: r["rank"]):
        got[r.user_id].append((r.product_id, r.score))
    assert dict(got) == want

    all_u = sorted(u)
    am = np.vstack([u[x] for x in all_u])
    want = brute.top_k(all_u, all_u, brute.cosine_matrix(am, am), 10, exclude_self=True)
    got = defaultdict(list)
    for r in sorted(cf.similar_users(model).collect(), key=lambda r: r["rank"]):
        got[r.user_id].append((r.similar_user_id, r.similarity))
    assert dict(got) == want

    all_p = sorted(v)
    pm = np.vstack([v[p] for p in all_p])
    full = brute.top_k(all_p, all_p, brute.cosine_matrix(pm, pm), 10, exclude_self=True)
    want = {p: [(i, s) for i, s in lst if i in catalogue] for p, lst in full.items()}
    got = defaultdict(list)
    for r in sorted(cf.cf_similar_items(model, prod).collect(), key=lambda r: r["rank"]):
        got[r.product_id].append((r.similar_product_id, r.similarity))
    assert dict(got) == {p: lst for p, lst in want.items() if lst}


def test_in_sample_error_and_reload(spark, fitted, scratch):
    users, inter, prod, cells, model = fitted
    m = cf.error_metrics(cells, model).first()
    us, its, x = _dense(cells)
    u = {r.user_id: np.array(r.factors) for r in model.user_factors.collect()}
    v = {r.product_id: np.array(r.factors) for r in model.item_factors.collect()}
    errs = [u[r.user_id] @ v[r.product_id] - r.interaction_score for r in cells.collect()]
    assert m.evaluated_pairs == len(errs)
    assert m.rmse == pytest.approx(np.sqrt(np.mean(np.square(errs))), rel=1e-9)
    assert m.mae == pytest.approx(np.mean(np.abs(errs)), rel=1e-9)
    card = pcf.model_card(users, prod, cells, model)
    pcf.save_cf_model(spark, model, card, scratch)
    back = pcf.load_cf_model(spark, scratch)
    a = {(r.user_id, r["rank"]): (r.product_id, r.score) for r in cf.cf_scores(users, inter, prod, model, 5).collect()}
    b = {(r.user_id, r["rank"]): (r.product_id, r.score) for r in cf.cf_scores(users, inter, prod, back, 5).collect()}
    assert a == b


def test_lists_do_not_depend_on_partitions_or_joins(spark, fitted):
    users, inter, prod, cells, model = fitted
    want = {(r.user_id, r.rank): r.product_id for r in cf.cf_recommend(users, inter, prod, model, 10).collect()}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        other = fit_svd(cells.repartition(5), 50)
        got = {(r.user_id, r.rank): r.product_id for r in cf.cf_recommend(users, inter, prod, other, 10).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want


def test_holdout_evaluation_counts(spark):
    d = os.path.join(data_root(), "sf0.001")
    r = pcf.cf_holdout_evaluation(spark, d).first()
    split = pcf.holdout_split(spark, d)
    assert r.train_pairs == split.filter("split = 'train'").count()
    assert r.test_pairs == split.filter("split = 'test'").count()
    assert 0 < r.evaluated_pairs <= r.test_pairs
    assert r.rmse >= r.mae > 0


def test_dense_index_across_many_ranges(spark, scratch):
    from pyspark.sql import functions as F
    counter = {"n": 0}

    def materialize(df):
        counter["n"] += 1
        path = f"{scratch}/ranges-{counter['n']}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    # Made-up ids with repeats and a null.
    ids = spark.createDataFrame([(f"id{i % 997:04d}",) for i in range(3000)] + [(None,)], "id string")
    got = {r.id: r.idx for r in cf.dense_index(ids, materialize, rows_per_range=50).collect()}
    want = {v: i for i, v in enumerate(sorted({f"id{i % 997:04d}" for i in range(3000)}))}
    assert got == want
    assert counter["n"] == 1
    assert ids.select(F.countDistinct("id")).first()[0] == len(got)


def test_item_vectors_go_to_few_blocks(spark, monkeypatch):
    """However many pieces the cells fill, a product's vector goes to each block once, and the product is the same."""
    from basketry.operators import svd
    monkeypatch.setattr(svd, "PIECE_CELLS", 20)
    g = np.random.default_rng(5)
    x = g.integers(0, 4, (90, 12)).astype(float)
    cells = spark.createDataFrame([(f"u{u}", f"p{p}", float(x[u, p])) for u, p in zip(*np.nonzero(x))], "user_id string, product_id string, x double")
    blocks = svd.pack(cells, cells.count())
    needs = blocks.needs.collect()
    assert blocks.cells.count() > svd.BLOCKS >= len({r["at"] for r in needs})
    assert len(needs) == len(set(needs))
    z = g.normal(size=(12, 3))
    vectors = spark.createDataFrame([(f"p{p}", [float(v) for v in z[p]]) for p in range(12)], "id string, vec array<double>")
    got = {r["id"]: r["vec"] for r in svd.multiply(blocks, vectors, np.eye(3), back=True).collect()}
    np.testing.assert_allclose([got[f"p{p}"] for p in range(12)], x.T @ (x @ z))


def test_each_block_of_cells_has_its_own_task(spark):
    """Two blocks in one task would double the time of every step of the fit."""
    from pyspark.sql import functions as F

    from basketry.operators import svd
    cells = spark.range(400_000).select(F.concat(F.lit("u"), F.col("id") % 5000).alias("user_id"), F.concat(F.lit("p"), F.col("id") % 77).alias("product_id"),
                                        F.lit(1.0).alias("x"))
    blocks = svd.pack(cells, 400_000).cells.select("block", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r["task"] for r in blocks}) == len({r["block"] for r in blocks}) == len(blocks) == svd.BLOCKS


def test_sums_over_short_and_long_rows():
    from basketry.operators import svd
    g = np.random.default_rng(3)
    row, col = np.minimum(g.integers(0, 900, 12_000), 700).astype(np.int32), g.integers(0, 40, 12_000).astype(np.int32)
    x, vectors, dense = g.normal(size=12_000), g.normal(size=(40, 5)), np.zeros((950, 40))
    np.add.at(dense, (row, col), x)
    np.testing.assert_allclose(svd._row_sums(row, col, x, vectors, 950), dense @ vectors, atol=1e-9)
    assert not svd._row_sums(row[:0], col[:0], x[:0], vectors, 3).any()
