"""Audits how far the word use of each source departs from that of its language and of the other sources.

Indexing takes one pass over the texts. A task gathers postings of a block of
documents in memory, counts by term and source, and spills them as a run sorted by
term when the block is full. The shuffle deals runs to hash shards of terms, where
Spark's sort merges them into frequencies. Pairs of sources start from what they
would differ by if no term occurred in either; one stream over the shards then
corrects that for the terms which do. Memory follows a block and the sources of one
term, never the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketry.llm.graph import written

#: Postings a task holds before it spills them, and cells of pairs of sources before it sends them on.
BLOCK_POSTINGS, PAIR_CELLS = 400_000, 1 << 20
BATCH_ROWS = 50_000
SHARE = 1_000_000_000
#: Letters A-Z as a-z, a-z and all bytes of non-ASCII characters; anything else parts two terms.
_TERMS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c > 127 else 32 for c in range(256))

#: The same figures in DuckDB, for all (lang, source) groups of a table `documents`.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms, row_number() OVER () AS n FROM documents),
w AS (SELECT lang, source, n, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY lang, term HAVING count(DISTINCT n) >= 10),
sizes AS (SELECT lang, count(term) AS v FROM (SELECT DISTINCT lang FROM d) LEFT JOIN kept USING (lang) GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS c FROM w JOIN kept USING (lang, term) GROUP BY ALL),
full_c AS (SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c FROM groups g JOIN kept k USING (lang)
           LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, c, 1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER (PARTITION BY lang, source) + 2 * v)::HUGEINT AS p
      FROM full_c JOIN sizes USING (lang)),
lc AS (SELECT lang, term, sum(c) AS c FROM c GROUP BY lang, term),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (c + 2)::HUGEINT) // (sum(c) OVER (PARTITION BY lang) + 2 * v)::HUGEINT AS q
      FROM lc JOIN sizes USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(x.value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN pairs x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
          UNION ALL
          SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM p JOIN q USING (lang, term) WHERE c > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def _runs(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and documents of every term in every block of documents."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("count", pa.int64()), ("docs", pa.int64())])

    def spill(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        rows = sorted((term, lang, source, n, docs[term]) for (lang, source), (counts, docs) in block.items() for term, n in counts.items())
        for at in range(0, len(rows), BATCH_ROWS):
            term, lang, source, n, docs = zip(*rows[at:at + BATCH_ROWS])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((lang, source, term, n, docs), schema.types)], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(n).to_pylist() for n in ("lang", "source", "text"))):
                counts, docs = block.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(_TERMS).split()
                held -= len(counts)
                counts.update(terms)
                docs.update(set(terms))
                held += len(counts)
                if held >= BLOCK_POSTINGS:
                    yield from spill(block)
                    block, held = {}, 0
        yield from spill(block)

    return docs.mapInArrow(index, "lang string, source string, term binary, count long, docs long")


def share(count: Column, total: Column) -> Column:
    """1 + floor(SHARE * count / total) for count <= total, exact up to totals of 9e15: long division, three digits a step."""
    out, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        out, rest = out * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
    return out + 1


def gap(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)), in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(postings: DataFrame) -> DataFrame:
    """(lang, a, b, value), a < b: what pairs of sources differ by through the terms that occur in both.

    `postings` holds lang, term, source, the term's share p there and the share zero
    of a term that doesn't occur there. Each pair gets, summed over its common terms,
    the true gap less what the two terms counted one by one come to.
    """
    schema = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def add(table: pa.Table) -> None:
            term = np.cumsum(table.column("first").to_numpy())
            p, zero = table.column("p").to_numpy(), table.column("zero").to_numpy()
            lang, source = (table.column(n).combine_chunks().dictionary_encode() for n in ("lang", "source"))
            langs, sources = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
            of, at, n = lang.indices.to_numpy().astype(np.int64), source.indices.to_numpy().astype(np.int64), len(sources)
            for d in range(1, len(term)):
                i = np.flatnonzero(term[d:] == term[:-d])
                if not len(i):
                    break
                j = i + d
                value = _gap(p[i], p[j]) - _gap(p[i], zero[j]) - _gap(zero[i], p[j]) + _gap(zero[i], zero[j])
                pairs, where = np.unique((of[i] * n + at[i]) * n + at[j], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, where, value)
                for pair, v in zip(pairs.tolist(), sums.tolist()):
                    totals[langs[pair // n // n], sources[pair // n % n], sources[pair % n]] += v

        def send() -> pa.RecordBatch:
            rows = [(*key, v) for key, v in totals.items()]
            totals.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            starts = np.flatnonzero(table.column("first").to_numpy())
            cut = int(starts[-1]) if len(starts) else 0  # the last term may go on in the next batch
            add(table.slice(0, cut))
            rest = table.slice(cut)
            if len(totals) > PAIR_CELLS:
                yield send()
        if rest is not None:
            add(rest)
        yield send()

    return postings.mapInArrow(stream, "lang string, a string, b string, value long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How each (lang, source) group of `docs` (text, lang, source) departs in its word use.

    Terms are runs of letters, with A-Z as a-z; those in at least `least_docs`
    documents of a language count. With counts smoothed by two, a term has a share p
    of a source's text and q of another text; its gap is (p - q)^2 / (p + q), in whole
    numbers of billionths, rounded down. Part `pair` has the sum of all gaps between
    the source and every other source of its language, part `term` the `top` gaps
    among terms that the source uses more than its language does. Returns lang,
    source, part, item (the other source, or the term), value and rank: from 1 in
    each group and part, by value, then item.

    Nulls in any of the three columns count as ''. A language without such terms gives
    pairs with value 0 and no terms, a language with one source no pairs. Repeated
    rows count as often as they occur, other columns are ignored, and an empty table
    gives no rows.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(empty("lang"), empty("source"), empty("text").cast("binary").alias("text"))
    term = W.partitionBy("lang", "term")
    counts = (_runs(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
              .withColumn("docs", F.sum("docs").over(term)).where(F.col("docs") >= least_docs)
              .withColumns({"in_lang": F.sum("count").over(term), "first": F.row_number().over(term.orderBy("source")) == 1}))
    counts = written(counts.select("lang", F.col("term").cast("string").alias("term"), "source", "count", "in_lang", "first"), "term_counts")

    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("count").alias("lang_total"))
    sources = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = written(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sources, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), (F.col("lang_total") + 2 * F.col("terms")).alias("lang_total"),
        (F.coalesce("total", F.lit(0)) + 2 * F.col("terms")).alias("total")), "groups")
    groups = groups.withColumn("zero", share(F.lit(2).cast("long"), F.col("total")))

    p = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count") + 2, F.col("total")))
    over = p.withColumn("q", share(F.col("in_lang") + 2, F.col("lang_total"))).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))

    # The gaps of a pair as if no term occurred in either source, then what each source's own terms change, then common ones.
    other = groups.select("lang", F.col("source").alias("other"), F.col("zero").alias("other_zero"))
    none = gap(F.col("zero"), F.col("other_zero"))
    base = groups.join(other, "lang").where("source < other").select(
        "lang", F.col("source").alias("a"), F.col("other").alias("b"), F.coalesce(F.col("terms") * none, F.lit(0)).alias("value"))
    alike = p.groupBy("lang", "source", "zero", "p").agg(F.count("*").alias("times"))
    single = alike.join(other, "lang").where("source <> other").select(
        "lang", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b"),
        (F.col("times") * (gap(F.col("p"), F.col("other_zero")) - none)).alias("value"))
    common = _corrections(p.select("lang", "term", "source", "first", "p", "zero").repartition("lang", "term")
                          .sortWithinPartitions("lang", "term", "source"))
    pairs = base.unionByName(single).unionByName(common).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("ends")
    pairs = pairs.select("lang", ends, "value").select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(over.withColumn("rank", rank).where(F.col("rank") <= top))
