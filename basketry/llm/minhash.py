"""Near-duplicate documents by word shingles: an LSH forest finds most links, an exact join the rest.

Each document gets one MinHash label in each of several trees, a string of short
hash values. In the sorted order of a tree, similar documents stand beside each
other behind a long common prefix. A region (a prefix that documents share)
gives two kinds of candidates: neighbours in sorted order, and every member with
the region's hub, its most central document. Crowded regions are cut again by a
longer prefix, so depth follows density. Whole shingle sets confirm the candidates.

The forest may miss a link, above all inside large families of similar texts.
So texts of different groups that share one of their rarest shingles are compared
too. Two sets that reach the similarity always share one, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.bpe import slices
from basketry.llm.graph import components, written
from basketry.llm.members import among, bitmap
from basketry.llm.shingles import mix, shingle_sets

TREES, DEPTHS = 20, (4, 8, 12)
#: Regions with more documents than this are cut by a longer prefix.
CROWDED = 1000
#: Hashed counters that rank shingles by rarity, and how many a task sends on together. Any ranking gives the same links.
COUNTERS, COUNTERS_SENT = 1 << 22, 1 << 18
#: Documents whose rare shingles are matched in one task.
DOCS_PER_BUCKET = 4000
#: Prefix entries that a task sends on together, about 6 MB.
SENT = 1 << 18
_ENTRY = np.dtype([("shingle", "<u8"), ("key", "<i8"), ("size", "<i4"), ("place", "<i4")])
_SKETCH = {"doc_id": "id", "n_shingles": "n", "parity": "parity"}
_DRAW = np.random.default_rng(42).integers(0, 1 << 32, (2, TREES * DEPTHS[-1]), np.uint64).astype(np.uint32)


def _labels(shingles: np.ndarray) -> list[bytes]:
    """One label per tree: 16 bits of each of the set's smallest hashes."""
    low = np.full(_DRAW.shape[1], 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024].astype(np.uint32)[:, None]
        np.minimum(low, ((part ^ _DRAW[0]) * (_DRAW[1] | np.uint32(1))).min(0), out=low)
    short = ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").reshape(TREES, -1)
    return [row.tobytes() for row in short]


def _key(shingles: np.ndarray) -> np.uint64:
    """A hash of the whole set."""
    return mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's hashes falls in each of many places, as bits.

    Shared shingles cancel out, so two sets differ in at least as many shingles as their parities do in bits.
    There are about as many places as shingles, 64 times a power of two.
    """
    places = 64 << ((len(shingles) - 1) // 64).bit_length()
    odd = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint and a key equal for equal sets, their parity and labels; empty sets have no fingerprint."""
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_shingles", T.LongType()),
                           T.StructField("fingerprint", T.BinaryType()), T.StructField("key", T.LongType()), T.StructField("parity", T.ArrayType(T.LongType())),
                           T.StructField("labels", T.ArrayType(T.BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                sizes, prints, keys, parities, labels = [], [], [], [], []
                for s in shingle_sets(texts, width):
                    sums = np.array([len(s), s.sum(dtype=np.uint64), _key(s)], np.uint64)
                    sizes.append(len(s))
                    prints.append(sums.tobytes() if len(s) else None)
                    keys.append(sums[2])
                    parities.append(_parity(s) if len(s) else None)
                    labels.append(_labels(s) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(np.array(keys, np.uint64).view(np.int64)),
                     pa.array(parities, pa.list_(pa.int64())), pa.array(labels, pa.list_(pa.binary()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_rows(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """doc_id and `shingles`, the distinct shingle hashes of the whole text, for the documents in `ids` (few others slip in).

    A bitmap of hashed ids, as large for any input, picks the rows, so no text is shuffled.
    """
    key = F.xxhash64("doc_id")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(ids, key))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = batch.filter(pa.array(among(batch.column("key").to_numpy(), wanted.value)))
            for part, texts in slices(few, "text"):
                sets = list(shingle_sets(texts, width))
                ends = pa.array(np.cumsum([0] + [len(s) for s in sets], dtype=np.int32))
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, values)], schema.names)

    return docs.where("doc_id is not null").select("doc_id", "text", key.alias("key")).mapInArrow(run, schema)


def forest_candidates(texts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a > b, that may reach the similarity, with `votes`, the trees' evidence for each.

    `texts` has one row per distinct set: doc_id, n_shingles, labels.
    """
    prefix = lambda depth: F.substring("label", 1, 2 * depth)
    rows = texts.select("doc_id", "n_shingles", F.posexplode("labels").alias("tree", "label"))
    shared = rows.groupBy("tree", prefix(DEPTHS[0]).alias("region")).agg(F.count("*").alias("near")).where("near > 1")
    rows = written(rows.withColumn("region", prefix(DEPTHS[0])).join(shared, ["tree", "region"]), "forest_rows")
    central = rows.groupBy("doc_id").agg(F.sum("near").alias("central"))
    rest = rows.drop("near", "region").join(central, "doc_id")
    own = F.struct("central", "doc_id", "n_shingles")
    pairs = []
    for depth in DEPTHS:
        keyed = rest.withColumn("region", prefix(depth))
        regions = keyed.groupBy("tree", "region").agg(F.count("*").alias("near"), F.max(own).alias("other")).where("near > 1")
        keyed = keyed.join(regions, ["tree", "region"])
        pairs.append(keyed.select("doc_id", "n_shingles", "other"))
        beside = F.lag(own).over(W.partitionBy("tree", "region").orderBy("label", "central", "doc_id"))
        pairs.append(keyed.where(F.col("near") <= CROWDED).select("doc_id", "n_shingles", beside.alias("other")))
        rest = keyed.where(F.col("near") > CROWDED).drop("region", "near", "other")
    small, large = F.least("n_shingles", "other.n_shingles"), F.greatest("n_shingles", "other.n_shingles")
    return (reduce(DataFrame.union, pairs).where("doc_id <> other.doc_id").where(100 * small >= percent * large)
            .groupBy(F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b"))
            .agg(F.count("*").alias("votes")))


def similar_parities(percent: int) -> Column:
    """False where the sets a and b (n_a, parity_a and so on) surely differ too much to reach the similarity."""
    def like(own: str, other: str) -> Column:
        """The parity over half as many places, if the other set has fewer."""
        half = (F.size(own) / 2).cast("int")
        folded = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(own) > F.size(other), folded).otherwise(F.col(own))

    differing = F.zip_with(like("parity_a", "parity_b"), like("parity_b", "parity_a"), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    # Sizes further apart give null here and stay.
    return F.coalesce((100 + percent) * bits <= (100 - percent) * (F.col("n_a") + F.col("n_b")), F.lit(True))


def _commonness(docs: DataFrame, width: int) -> np.ndarray:
    """The binary logarithm of how many of `docs` hold a shingle, by hashed counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for s in shingle_sets(texts, width):
                    np.add.at(total, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
        for start in range(0, COUNTERS, COUNTERS_SENT):
            part = total[start:start + COUNTERS_SENT]
            at = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays([pa.array((at + start).astype(np.int32)), pa.array(part[at].astype(np.int64))], ["at", "n"])

    counts = docs.select("text").mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found = counts.select("at", F.floor(F.log2("n")).cast("byte").alias("log")).where("log > 0").toArrow()
    out = np.zeros(COUNTERS, np.uint8)
    out[found.column("at").to_numpy()] = found.column("log").to_numpy()
    return out


def rare_meetings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(shingle, key, size, place) of the sets that share a shingle of their prefixes, the rarest shingles of each set.

    A prefix is so long that two sets of the similarity cannot differ in all of it.
    """
    buckets = max(1, -(-docs.count() // DOCS_PER_BUCKET))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(docs, width))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(held: list[np.ndarray]) -> pa.RecordBatch:
            entries = np.concatenate(held)
            bucket = (entries["shingle"] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            parts = np.split(entries[order], first[1:])
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array([p.tobytes() for p in parts], pa.binary())], ["bucket", "entries"])

        held, waiting = [], 0
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for s in filter(len, shingle_sets(texts, width)):
                    size = len(s) + 1 - -(-len(s) * percent // 100)
                    rank = common.value[(s % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(58) | s >> np.uint64(6)
                    first = np.argpartition(rank, size - 1)[:size]
                    entries = np.empty(size, _ENTRY)
                    entries["shingle"], entries["place"] = s[first[np.argsort(rank[first])]], np.arange(size)
                    entries["key"], entries["size"] = _key(s).view(np.int64), len(s)
                    held.append(entries)
                    waiting += size
                    if waiting >= SENT:
                        yield sent(held)
                        held, waiting = [], 0
        if held:
            yield sent(held)

    def meet(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), _ENTRY)
        entries = entries[np.lexsort((entries["key"], entries["shingle"]))]
        again = (entries["shingle"][1:] == entries["shingle"][:-1]) & (entries["key"][1:] == entries["key"][:-1])
        entries = entries[np.concatenate([[True], ~again])]
        same = np.concatenate([[False], entries["shingle"][1:] == entries["shingle"][:-1], [False]])
        entries = entries[same[1:] | same[:-1]]  # a shingle of one set alone joins nothing
        return pa.table({name: entries[name].astype(np.int64) for name in _ENTRY.names})

    blobs = docs.select("text").mapInArrow(prefixes, "bucket long, entries binary")
    return blobs.groupBy("bucket").applyInArrow(meet, "shingle long, key long, size long, place long")


def missed_candidates(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs (a, b) of texts in different groups that can still reach the similarity.

    `groups` has one row per distinct set: key, doc_id, component, n_shingles and parity.
    """
    buckets = max(1, -(-docs.count() // DOCS_PER_BUCKET))

    def across(table: pa.Table) -> pa.Table:
        shingle, key, size, place = (table.column(c).to_numpy() for c in _ENTRY.names)
        group = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.lexsort((group, shingle))
        shingle, key, size, place, group = shingle[order], key[order], size[order], place[order], group[order]
        new = shingle[1:] != shingle[:-1]
        ends = lambda change: np.append(np.flatnonzero(change) + 1, len(key))[np.concatenate([[0], np.cumsum(change)])]
        last, one, other = ends(new), np.arange(len(key)), ends(new | (group[1:] != group[:-1]))
        distinct = lambda tables: pa.concat_tables(tables).group_by(["a", "b"]).aggregate([])
        held, waiting = [pa.table({"a": key[:0], "b": key[:0]})], 0
        # Each set meets the sets behind its own group, one at a time, so members of a group never meet.
        while len(one := one[going := other < last[one]]):
            other = other[going]
            common = -(-percent * (size[one] + size[other]) // (100 + percent))
            # The first shingle in common has all the others behind it, in both sets.
            near = (size[one] - place[one] >= common) & (size[other] - place[other] >= common)
            a, b = key[one[near]], key[other[near]]
            held.append(pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}))
            waiting += len(a)
            if waiting > 1 << 20:
                held, waiting = [distinct(held)], 0
            other = other + 1
        return distinct(held)

    rows = rare_meetings(docs, width, percent).join(groups.select("key", "component"), "key")
    pairs = (rows.groupBy(F.pmod("shingle", F.lit(buckets)).alias("bucket")).applyInArrow(across, "a long, b long").distinct())
    named = lambda end: groups.select(F.col("key").alias(end), *(F.col(c).alias(f"{short}_{end}") for c, short in _SKETCH.items()))
    return pairs.join(named("a"), "a").join(named("b"), "b").where(similar_parities(percent)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets have 100 * intersection >= percent * union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are linked by a Jaccard similarity of `percent` or more.

    Returns one row per row of `docs`: doc_id, n_shingles, component_id (the
    smallest id reachable over links, its own included) and kept (true for that
    smallest id). Texts without words link with nothing. Rows with a null id take
    no part: their component is null and they are kept. Rows that repeat an id
    are compared as texts of their own. Other columns are left out.
    """
    signed = written(signatures(docs, width), "signatures")
    first = lambda *names: [F.first(n).alias(n) for n in names]
    texts = written(signed.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
                    .agg(F.min("doc_id").alias("first_id"), *first("n_shingles", "key", "parity", "labels")), "distinct_sets")
    sketch = lambda end: texts.select(F.col("first_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}"))
    pairs = forest_candidates(texts.withColumnRenamed("first_id", "doc_id"), percent)
    pairs = written(pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(similar_parities(percent)).select("a", "b", "votes"), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = written(shingle_rows(docs, ends, width), "shingle_sets")
    strongest = (pairs.select("a", "b", "votes", F.explode(F.array("a", "b")).alias("end"))
                 .groupBy("end").agg(F.max(F.struct("votes", "a", "b")).alias("best")).select("best.a", "best.b").distinct())
    links = written(confirmed(strongest, sets, percent), "links")
    linked = components(links)
    group = lambda end: linked.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    apart = (pairs.join(strongest, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
             .where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b"))
    more = confirmed(apart, sets, percent)
    edges = lambda groups: groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    linked = components(edges(linked).union(more))
    sole = texts.select("fingerprint", "key", "n_shingles", "parity", F.col("first_id").alias("node"))
    groups = sole.join(linked, "node", "left").select("key", F.col("node").alias("doc_id"), F.coalesce("component", "node").alias("component"), "n_shingles", "parity")
    known = docs.where("doc_id is not null and text is not null")
    missed = written(missed_candidates(known, written(groups, "groups"), width, percent), "missed_candidates")
    ends = missed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    final = components(edges(linked).union(confirmed(missed, shingle_rows(docs, ends, width), percent)))
    members = sole.join(final, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("found"))
    whole = signed.drop("labels", "key", "parity").join(members, "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
