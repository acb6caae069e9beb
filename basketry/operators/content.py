"""Content-based filtering: product vectors, user profiles and similarity rankings.

Vectors are built column-wise with JVM expressions: one-hot blocks from small
collected vocabularies, exact quartiles from a one-row aggregate, and a
TF-IDF block from a long (product, term) table. User profiles are weighted
sums over the filled positions of product vectors, from events pre-aggregated
to (user, product) pairs, so a heavy user costs no more than its products.
Rankings use the blocked scorer in `operators.scoring`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import SCORE_DECIMALS, top_k
from basketry.functions.weights import interaction_weight
from basketry.operators import features as fe
from basketry.operators.quality import sample_order
from basketry.operators.quantiles import exact_percentiles
from basketry.operators.scoring import top_k_scores
from basketry.operators.svd import multiply_sparse, pack
from basketry.session import written

PRICE_BINS = ("budget", "mid_range", "premium", "luxury")
# Right-closed rating bands: (upper edge, label); the lowest band starts above 0.
RATING_BANDS = ((3.5, "low_rating"), (4.0, "good_rating"), (4.5, "high_rating"), (5.0, "excellent_rating"))
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"  # runs of 2+ Unicode letters, digits or underscores
MAX_FEATURES = 100
MIN_DF = 2


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords("english"))


# ----------------------------------------------------------------------------- numeric blocks

def price_zscore(products: DataFrame) -> DataFrame:
    """(price - mean) / population std over non-null prices; 0 when the std is 0."""
    stats = F.broadcast(products.agg(F.avg("price").alias("_mu"), F.stddev_pop("price").alias("_sd")))
    z = F.when(F.col("price").isNull(), F.lit(None).cast("double")) \
        .when(F.col("_sd") > 0, (F.col("price") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    return products.crossJoin(stats).select("product_id", z.alias("price_zscore"))


def price_quartile_bins(products: DataFrame) -> DataFrame:
    """Right-closed bins by the catalogue's own exact price quartiles."""
    qs = exact_percentiles(products, [], "price", [0.25, 0.5, 0.75])
    qs = F.broadcast(qs.select(F.col("p0").alias("q25"), F.col("p1").alias("q50"), F.col("p2").alias("q75")))
    p = F.col("price")
    b = (F.when(p.isNull() | (p <= 0), F.lit(None).cast("string"))
         .when(p <= F.col("q25"), "budget").when(p <= F.col("q50"), "mid_range")
         .when(p <= F.col("q75"), "premium").otherwise("luxury"))
    return products.crossJoin(qs).select("product_id", "price", "q25", "q50", "q75", b.alias("price_bin"))


def rating_band(r: Column) -> Column:
    expr = F.when(r.isNull() | (r <= 0), F.lit(None).cast("string"))
    for edge, name in RATING_BANDS:
        expr = expr.when(r <= edge, name)
    return expr


def rating_bins(products: DataFrame) -> DataFrame:
    return products.select("product_id", "rating", rating_band(F.col("rating")).alias("rating_bin"))


# ----------------------------------------------------------------------------- text block

def tokens(products: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """product_id with its lower-cased, stop-word-filtered token list."""
    stop = default_stop_words() if stop_words is None else list(stop_words)
    text = F.lower(F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" "),
                            F.coalesce(F.col("description"), F.lit(""))))
    toks = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    stop_arr = F.array(*[F.lit(w) for w in stop]) if stop else F.array().cast("array<string>")
    kept = F.filter(toks, lambda t: ~F.array_contains(stop_arr, t))
    return products.select("product_id", kept.alias("tokens"))


def text_terms(products: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Unigram and bigram counts per product (bigrams over tokens kept after stop-word removal)."""
    t = tokens(products, stop_words)
    toks = F.col("tokens")
    bigrams = F.zip_with(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                         F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    terms = t.select("product_id", F.explode(F.concat(toks, F.when(F.size(toks) > 1, bigrams)
                                                      .otherwise(F.array().cast("array<string>")))).alias("term"))
    return terms.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("term_count"))


def fit_vocabulary(terms: DataFrame, max_features: int = MAX_FEATURES, min_df: int = MIN_DF) -> DataFrame:
    """Terms in >= min_df products, the max_features most frequent, positioned alphabetically."""
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("document_frequency"),
                                     F.sum("term_count").alias("total_count"))
    kept = stats.filter(F.col("document_frequency") >= min_df) \
        .orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    pos = top_k(kept, [], [F.asc("term")], None, "position").withColumn("position", F.col("position") - 1)
    return pos.select("term", "position", "document_frequency", "total_count")


def tfidf(terms: DataFrame, vocabulary: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Smoothed TF-IDF of vocabulary terms, L2-normalised per product.

    n_docs: a one-row DataFrame with column `n` (number of products).
    """
    idf = F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("document_frequency"))) + F.lit(1.0)
    raw = (terms.join(F.broadcast(vocabulary.select("term", "document_frequency")), "term")
           .crossJoin(F.broadcast(n_docs)).withColumn("_raw", F.col("term_count") * idf))
    norms = raw.groupBy("product_id").agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, "product_id").select("product_id", "term", (F.col("_raw") / F.col("_norm")).alias("tfidf"))


# ----------------------------------------------------------------------------- vectors

@dataclass
class ContentModel:
    """Product vectors with their layout, vocabulary and (optionally) user profiles."""
    vectors: DataFrame          # product_id, features array<double>
    feature_names: list[str]    # position -> name
    families: dict[str, int]    # block name -> width
    vocabulary: DataFrame | None
    products: DataFrame

    @property
    def dim(self) -> int:
        return len(self.feature_names)


def build_content_model(products: DataFrame, lite: bool = False, stop_words: list[str] | None = None,
                        max_features: int = MAX_FEATURES, min_df: int = MIN_DF,
                        n_brands: int = fe.TOP_BRANDS) -> ContentModel:
    """Full (126-style) or lite product vectors.

    Full blocks: categories, top brands, price z-score, four quartile price bins,
    rating / 5, four rating bins, TF-IDF terms in position order. Lite keeps the
    categories, brands, z-score and rating / 5.
    """
    cats = fe.category_vocabulary(products)
    brands = fe.top_brands(products, n_brands)
    z = price_zscore(products)
    base = products.select("product_id", "category", "brand", "rating").join(z, "product_id", "left")
    blocks: list[Column] = [
        F.array(*[F.when(F.col("category") == F.lit(c), 1.0).otherwise(0.0) for c, _ in cats])
        if cats else F.array().cast("array<double>"),
        F.array(*[F.when(F.col("brand") == F.lit(b), 1.0).otherwise(0.0) for b, _ in brands])
        if brands else F.array().cast("array<double>"),
        F.array(F.coalesce(F.col("price_zscore"), F.lit(0.0))),
    ]
    names = [f for _, f in cats] + [f for _, f in brands] + ["price_normalized"]
    families = {"category": len(cats), "brand": len(brands)}
    r5 = F.array(F.coalesce(F.col("rating") / F.lit(5.0), F.lit(0.0)))
    vocab_df = None
    if lite:
        blocks.append(r5)
        names.append("rating_normalized")
        families.update(price=1, rating=1)
    else:
        qb = price_quartile_bins(products).select("product_id", "price_bin")
        base = base.join(qb, "product_id", "left")
        blocks.append(F.array(*[F.when(F.col("price_bin") == F.lit(b), 1.0).otherwise(0.0) for b in PRICE_BINS]))
        names += [f"price_{b}" for b in PRICE_BINS]
        blocks.append(r5)
        names.append("rating_normalized")
        rb = rating_band(F.col("rating"))
        blocks.append(F.array(*[F.when(rb == F.lit(b), 1.0).otherwise(0.0) for _, b in RATING_BANDS]))
        names += [b for _, b in RATING_BANDS]
        # Splitting texts is most of the work and its result is read several times. A small catalogue file would be one task.
        spread = products.repartition(products.sparkSession.sparkContext.defaultParallelism, "product_id")
        terms = written(text_terms(spread, stop_words), "product_terms")
        vocab_df = fit_vocabulary(terms, max_features, min_df)
        vocab = [r["term"] for r in vocab_df.orderBy("position").collect()]  # at most max_features
        n_docs = products.agg(F.count(F.lit(1)).cast("double").alias("n"))
        weights = tfidf(terms, vocab_df, n_docs).join(F.broadcast(vocab_df.select("term", "position")), "term")
        per = weights.groupBy("product_id").agg(
            F.map_from_entries(F.collect_list(F.struct("position", "tfidf"))).alias("_tf"))
        base = base.join(per, "product_id", "left")
        positions = F.sequence(F.lit(0), F.lit(len(vocab) - 1)) if vocab else F.array().cast("array<int>")
        blocks.append(F.transform(positions, lambda p: F.coalesce(F.col("_tf")[p], F.lit(0.0)))
                      if vocab else F.array().cast("array<double>"))
        names += [f"text_{t}" for t in vocab]
        families.update(price=5, rating=5, text=len(vocab))
    vectors = written(base.select("product_id", F.concat(*blocks).alias("features")), "product_vectors")
    return ContentModel(vectors, names, families, vocab_df, products)


def lite_view(model: ContentModel, profiles: DataFrame) -> tuple[ContentModel, DataFrame]:
    """The lite vectors and profiles within full ones: both hold the same entries at other positions."""
    names = model.feature_names
    at = [*range(names.index("price_normalized") + 1), names.index("rating_normalized")]
    features = F.array(*[F.col("features")[i] for i in at]).alias("features")
    lite = ContentModel(model.vectors.select("product_id", features), [names[i] for i in at], {}, None, model.products)
    return lite, profiles.select("user_id", "total_interactions", "total_weight", features)


def product_vectors(products: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return build_content_model(products, lite=False, stop_words=stop_words).vectors


def product_vectors_lite(products: DataFrame) -> DataFrame:
    return build_content_model(products, lite=True).vectors


def user_profiles(interactions: DataFrame, vectors: DataFrame, dim: int,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean product vector per user over all events (unknown products add zeros).

    Events are first reduced to (user, product) pairs, packed into blocks of whole users.
    A block gets the vector of each product its users touched once, as its filled positions.
    """
    pairs = written(interactions.filter(F.col("user_id").isNotNull()).groupBy("user_id", "product_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum(interaction_weight("interaction_type", weights)).alias("_w")), "profile_pairs")
    totals = pairs.groupBy("user_id").agg(F.sum("_n").alias("total_interactions"), F.sum("_w").alias("total_weight"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    if not dim:
        return written(totals.withColumn("features", zeros), "user_profiles")
    filled = F.filter(F.transform("features", lambda v, i: F.struct(i.alias("at"), v.alias("value"))), lambda e: e["value"] != 0)
    blocks = pack(pairs.where("product_id is not null").select("user_id", "product_id", F.col("_w").cast("double").alias("x")), pairs.count())
    sums = multiply_sparse(blocks, vectors.select(F.col("product_id").alias("id"), filled.alias("filled")), dim).withColumnRenamed("id", "user_id")
    tw = F.col("total_weight")
    feats = F.when((tw > 0) & F.col("vec").isNotNull(), F.transform("vec", lambda v: v / tw)).otherwise(zeros)
    profiles = written(totals.join(sums, "user_id", "left").select("user_id", "total_interactions", "total_weight", feats.alias("features")), "user_profiles")
    for held in (blocks.cells, blocks.needs):
        held.unpersist()
    return profiles


# ----------------------------------------------------------------------------- rankings

def _rated(products: DataFrame) -> DataFrame:
    return products.filter(F.col("rating").isNotNull())


def highest_rated(products: DataFrame, n: int) -> DataFrame:
    """The n highest-rated products (ties by id), numbered 1..n; bounded by n rows."""
    first = _rated(products).orderBy(F.desc("rating"), F.asc("product_id")).limit(n)
    return top_k(first, [], [F.desc("rating"), F.asc("product_id")], None).select("rank", "product_id", "rating")


def cold_users(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct users with no interaction row carrying their id."""
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    seen = interactions.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return ids.join(seen, "user_id", "left_anti")


def with_fallback_list(cold: DataFrame, fallback: DataFrame) -> DataFrame:
    """Each cold user with the same bounded fallback list (n rows, broadcast)."""
    return cold.crossJoin(F.broadcast(fallback))


def highest_rated_lists(ids: DataFrame, products: DataFrame, n: int, seen: DataFrame | None = None) -> DataFrame:
    """For each user_id of `ids`, the n highest-rated products outside its `seen` pairs: user_id, rank, product_id, rating."""
    if seen is None:
        return with_fallback_list(ids, highest_rated(products, n))
    own = seen.join(ids, "user_id", "left_semi")
    counts = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    most = counts.agg(F.max("_seen")).first()[0] or 0
    # The first n + s places of the common order hold n products outside any s seen ones.
    places = F.explode(F.sequence(F.lit(1), (F.lit(n) + F.coalesce(F.col("_seen"), F.lit(0))).cast("int"))).alias("_place")
    common = highest_rated(products, n + most).withColumnRenamed("rank", "_place")
    open_ = (ids.join(counts, "user_id", "left").select("user_id", places).join(common, "_place")
             .join(own, ["user_id", "product_id"], "left_anti"))
    return top_k(open_, ["user_id"], [F.asc("_place")], n).select("user_id", "rank", "product_id", "rating")


def cb_cold_start(users: DataFrame, interactions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Highest-rated products, scored rating / 5, for users without history."""
    lst = highest_rated(products, n).select("rank", "product_id", (F.col("rating") / 5.0).alias("score"))
    return (with_fallback_list(cold_users(users, interactions), lst)
            .select("user_id", "rank", "product_id", "score", F.lit("cold_start_highest_rated").alias("reason")))


def category_top_rated(products: DataFrame, n: int = 10) -> DataFrame:
    """Top n by rating in each category, scored rating / 5."""
    ranked = top_k(_rated(products).filter(F.col("category").isNotNull()), ["category"],
                   [F.desc("rating"), F.asc("product_id")], n)
    return ranked.select("category", "rank", "product_id", (F.col("rating") / 5.0).alias("score"))


def similar_products(vectors: DataFrame, dim: int, n: int = 10) -> DataFrame:
    """Top n other products by cosine of product vectors."""
    q = vectors.select(F.col("product_id").alias("qid"), F.col("features").alias("vec"))
    i = vectors.select(F.col("product_id").alias("iid"), F.col("features").alias("vec"))
    r = top_k_scores(q, i, n, dim=dim, metric="cosine", exclude_self=True)
    return r.select(F.col("qid").alias("product_id"), "rank", F.col("iid").alias("similar_product_id"),
                    F.col("score").alias("similarity"))


def seen_products(interactions: DataFrame, exclude: str | None) -> DataFrame | None:
    """(user_id, product_id) pairs to leave out: none, every interacted or every purchased one."""
    if exclude in (None, "none"):
        return None
    rows = interactions.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    if exclude == "purchased":
        rows = rows.filter(F.col("interaction_type") == "purchase")
    elif exclude != "interacted":
        raise ValueError("exclude must be None, 'interacted' or 'purchased'")
    return rows.select("user_id", "product_id").distinct()


def barred(seen: DataFrame | None) -> DataFrame | None:
    """The seen pairs as the scorer takes them."""
    return None if seen is None else seen.select(F.col("user_id").alias("qid"), F.col("product_id").alias("iid"))


def profile_queries(profiles: DataFrame, users: DataFrame | None = None) -> DataFrame:
    q = profiles.select(F.col("user_id"), F.col("features").alias("vec"))
    if users is not None:
        q = q.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return q.withColumnRenamed("user_id", "qid")


def _items(vectors: DataFrame, products: DataFrame | None = None, group: str | None = None) -> DataFrame:
    it = vectors.select(F.col("product_id").alias("iid"), F.col("features").alias("vec"))
    if group is not None:
        it = it.join(products.select(F.col("product_id").alias("iid"), F.col(group).alias("grp")), "iid")
    return it


def content_side(users: DataFrame, interactions: DataFrame, products: DataFrame, model: ContentModel,
                 profiles: DataFrame, n: int, exclude: str | None = None) -> DataFrame:
    """Top n by cosine(profile, product), or by rating for users without a profile: user_id, rank, product_id, score, warm."""
    seen = seen_products(interactions, exclude)
    items = _items(model.vectors).join(products.select(F.col("product_id").alias("iid")), "iid", "left_semi")
    r = top_k_scores(profile_queries(profiles, users), items, n, dim=model.dim, metric="cosine", excluded=barred(seen))
    warm = r.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("product_id"), "score", F.lit(True).alias("warm"))
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    cold = highest_rated_lists(ids.join(profiles.select("user_id"), "user_id", "left_anti"), products, n, seen)
    return warm.unionByName(cold.select("user_id", "rank", "product_id", (F.col("rating") / 5.0).alias("score"), F.lit(False).alias("warm")))


def cb_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame, model: ContentModel,
                 profiles: DataFrame, n: int = 10, exclude: str | None = None) -> DataFrame:
    """Top n by cosine(profile, product) for users with a profile, the rating fallback otherwise."""
    reason = F.when(F.col("warm"), "content_based_user_profile").otherwise("cold_start_highest_rated")
    return content_side(users, interactions, products, model, profiles, n, exclude).select(
        "user_id", "rank", "product_id", "score", reason.alias("reason"))


def category_recommend(users: DataFrame, interactions: DataFrame, products: DataFrame, model: ContentModel,
                       profiles: DataFrame, n: int = 10) -> DataFrame:
    """Top n per (user, category): profile cosine for users with history, category top-rated otherwise."""
    q = profile_queries(profiles, users)
    items = _items(model.vectors, products, "category").filter(F.col("grp").isNotNull())
    r = top_k_scores(q, items, n, dim=model.dim, metric="cosine", per_group=True)
    warm = r.select(F.col("qid").alias("user_id"), F.col("grp").alias("category"), "rank",
                    F.col("iid").alias("product_id"), "score")
    cold = with_fallback_list(cold_users(users, interactions), category_top_rated(products, n))
    return warm.unionByName(cold.select("user_id", "category", "rank", "product_id", "score"))


def category_page_recommend(requests: DataFrame, products: DataFrame, model: ContentModel, profiles: DataFrame,
                            n: int = 10) -> DataFrame:
    """Top n of a category for each distinct (user_id, category) request, with catalogue details.

    Shoppers with a profile get the category's products by cosine, everyone else, a
    null user_id too, its highest-rated ones. Profiles meet only the products of the
    categories asked for, so the work follows the requests.
    """
    asked = requests.select("user_id", "category").filter(F.col("category").isNotNull()).distinct()
    known = asked.join(profiles.select("user_id", F.col("features").alias("vec")), "user_id")
    q = known.select(F.col("user_id").alias("qid"), F.col("category").alias("grp"), "vec")
    items = _items(model.vectors, products, "category").join(asked.select(F.col("category").alias("grp")), "grp", "left_semi")
    r = top_k_scores(q, items, n, dim=model.dim, metric="cosine", same_group=True)
    warm = r.select(F.col("qid").alias("user_id"), F.col("grp").alias("category"), "rank", F.col("iid").alias("product_id"), "score")
    others = asked.join(profiles.select("user_id"), "user_id", "left_anti").join(category_top_rated(products, n), "category")
    details = products.select("product_id", "name", "brand", "price", "rating")
    return warm.unionByName(others).join(details, "product_id").select(
        "user_id", "category", "rank", "product_id", "score", "name", "brand", "price", "rating")


def evaluate_content(interactions: DataFrame, products: DataFrame, model: ContentModel,
                     profiles: DataFrame, sample: int = 100, seed: int = 42, n: int = 10) -> DataFrame:
    """Mean similarity, category diversity and sampled coverage of the content recommender."""
    profiled = interactions.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    picked = profiled.withColumn("_h", sample_order(F.col("user_id"), seed)).orderBy("_h", "user_id").limit(sample)
    # Sampled users are ranked whether or not the users table has them.
    q = profile_queries(profiles.join(picked.select("user_id"), "user_id", "left_semi"))
    recs = top_k_scores(q, _items(model.vectors), n, dim=model.dim, metric="cosine").select(F.col("iid").alias("product_id"), "score")
    rec_stats = (recs.join(products.select("product_id", "category"), "product_id", "left")
                 .agg(F.avg("score").alias("avg_similarity_score"),
                      F.countDistinct("category").alias("_rec_cats")))
    all_cats = products.agg(F.countDistinct("category").alias("_cats"))
    counts = picked.agg(F.count(F.lit(1)).alias("sampled_users")).crossJoin(
        profiled.agg(F.count(F.lit(1)).alias("_profiled")))
    rated = _rated(products).agg(F.count(F.lit(1)).alias("_rated"))
    cold_list = highest_rated(products, n).agg(F.count(F.lit(1)).alias("_cold"))
    return (counts.crossJoin(rec_stats).crossJoin(all_cats).crossJoin(rated).crossJoin(cold_list)
            .select(F.col("sampled_users").cast("bigint"), "avg_similarity_score",
                    F.try_divide(F.col("_rec_cats").cast("double"), F.col("_cats").cast("double"))
                    .alias("category_diversity"),
                    F.try_divide(F.col("sampled_users").cast("double"), F.col("_profiled").cast("double"))
                    .alias("recommendation_coverage"),
                    (F.col("_cold") == F.least(F.lit(n), F.col("_rated"))).alias("cold_start_handled")))
