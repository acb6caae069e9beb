"""Language of each document as a mixture: which languages a text holds, and how much of each.

A model is a table of byte 4-gram probabilities per language. For a text,
expectation-maximisation estimates the languages' shares from the likelihoods of
its 4-grams. Languages are then dropped one by one while the likelihood, less a
penalty for each language kept, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.bpe import slices

BUCKETS = 1 << 16
#: Documents of each language that the tables are learned from.
TRAIN_PER_LANGUAGE = 5000
#: Neighbouring 4-grams overlap, so a text of n of them counts as n / OVERLAP observations.
OVERLAP, STEPS = 4, 12
UNKNOWN = "und"
_CLEAN = np.where([chr(c).isalpha() or c > 127 for c in range(256)], np.arange(256), 32).astype(np.uint32)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed 4-grams of the lower-cased text with their counts; other ASCII than letters counts as a space."""
    raw = _CLEAN[np.frombuffer(b"  " + text.lower().encode("utf-8", "replace") + b"  ", np.uint8)]
    codes = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
    return np.unique(codes * np.uint32(2654435761) >> np.uint32(16), return_counts=True)


def shares(likelihood: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Each language's share by expectation-maximisation, and the log-likelihood it reaches."""
    part = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps if len(part) > 1 else 0):
        part = part * (counts / (likelihood @ part) @ likelihood) / counts.sum()
    return part, float(counts @ np.log(likelihood @ part)) / OVERLAP


def mixture(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(languages kept, their shares) by penalised likelihood."""
    kept = np.arange(likelihood.shape[1])
    part, fit = shares(likelihood, counts)
    penalty = np.log(max(2.0, counts.sum() / OVERLAP)) / 2
    while len(kept) > 1:
        small = part <= 0.01
        drop = small if small.any() and not small.all() else np.arange(len(kept)) == part.argmin()
        fewer, fewer_fit = shares(likelihood[:, kept[~drop]], counts)
        if fewer_fit + penalty * drop.sum() < fit:
            break
        kept, part, fit = kept[~drop], fewer, fewer_fit
    return kept, part


def learn_languages(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their 4-gram probabilities (BUCKETS x languages), from `docs` with doc_id, text and lang.

    Rows with a null text or lang are left out. Of each language about
    `per_language` documents are used, picked by a hash of their ids. The table's
    size follows the number of languages, not of documents.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    found = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not found:
        return [], np.ones((BUCKETS, 0))
    names = sorted(found)
    spread = 1 << 20
    limits = F.create_map(*[F.lit(x) for n in names for x in (n, int(spread * min(1.0, per_language / found[n])))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < limits[F.col("lang")])
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("gram", T.IntegerType()),
                           T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                codes, n = grams(text)
                seen.setdefault(lang, np.zeros(BUCKETS, np.int64))[codes] += n
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at])], schema.names)

    counts = sample.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((BUCKETS, len(names)))
    place = {n: i for i, n in enumerate(names)}
    table[counts.column("gram").to_numpy(), [place[x] for x in counts.column("lang").to_pylist()]] = counts.column("n").to_numpy()
    table += 0.05
    return names, table / table.sum(0)


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """`docs` with lang_pred, the language with the largest share of the whole text, its share as score, and all shares.

    A text that is null or has no letter is `und` with score 0, and so is every
    text where no language is known. Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "lang_shares")
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))])
    shared = kept.sparkSession.sparkContext.broadcast((names, table))

    def one(text: str | None) -> tuple[str, float, list[tuple[str, float]]]:
        own_names, own_table = shared.value
        if not own_names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        codes, counts = grams(text)
        found, part = mixture(own_table[codes], counts)
        best = int(part.argmax())
        return own_names[found[best]], min(1.0, float(part[best])), [(own_names[i], float(p)) for i, p in zip(found, part)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64()))
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = zip(*map(one, texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(v, k) for v, k in zip(found, kinds))], schema.names)

    return kept.mapInArrow(run, schema)
