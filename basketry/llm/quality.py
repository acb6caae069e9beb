"""Text quality from a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. The
bytes of a word that equals the word before it have an embedding of their own,
so that short filters can see repetition of long words.
Learned filters slide over every chunk; each filter's largest response over
the whole text is kept, and a two-layer head turns these responses into the
probability that the text is good. The network is trained on a bounded sample
of labelled rows and then scores any number of texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.shingles import word_hashes

WIDTH, STRIDE, DIM, FILTERS, HIDDEN = 12, 4, 8, 32, 16
CHUNK = 1024
#: Labelled texts used for training, per class.
TRAIN_PER_CLASS = 1500
#: Chunks that meet the filters at once, and characters scored at once unless one text has more.
CHUNKS_AT_ONCE = 256
CHARS_AT_ONCE = 4_000_000


def symbols(data: bytes) -> np.ndarray:
    """The bytes of a text, plus 256 from the start of each repeated word to the next word."""
    starts, words = word_hashes(data)
    out = np.frombuffer(data, np.uint8).astype(np.uint16)
    if len(starts) > 1:
        again = np.concatenate([[False], words[1:] == words[:-1]])
        out[starts[0]:] += np.repeat(again * np.uint16(256), np.diff(np.append(starts, len(data))))
    return out


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(chunk rows, first row of each text): zero-padded chunks that overlap by a filter's width."""
    hop = CHUNK - WIDTH
    datas = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    counts = [max(1, -(-len(d) // hop)) for d in datas]
    first = np.cumsum([0] + counts[:-1])
    rows = np.zeros((sum(counts), CHUNK), np.uint16)
    for data, at, n in zip(datas, first, counts):
        raw = symbols(data)
        for k in range(n):
            part = raw[k * hop:k * hop + CHUNK]
            rows[at + k, :len(part)] = part
    return rows, first


@dataclass
class ByteConvNet:
    """Weights of the network; `fit` trains them, `score` applies them to whole texts."""

    seed: int = 7
    shift: float = 0.0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            g = np.random.default_rng(self.seed)
            draw = lambda *shape, scale: g.normal(0, scale, shape).astype(np.float32)
            self.weights = {"embed": draw(512, DIM, scale=0.5),
                            "filters": draw(WIDTH * DIM, FILTERS, scale=(WIDTH * DIM) ** -0.5),
                            "bias": np.zeros(FILTERS, np.float32),
                            "hidden": draw(FILTERS, HIDDEN, scale=FILTERS ** -0.5),
                            "hidden_bias": np.zeros(HIDDEN, np.float32),
                            "out": draw(HIDDEN, scale=HIDDEN ** -0.5), "out_bias": np.zeros(1, np.float32)}

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's largest response in each chunk and its position there, a few chunks at a time."""
        largest, places = [], []
        for at in range(0, len(rows), CHUNKS_AT_ONCE):
            embedded = self.weights["embed"][rows[at:at + CHUNKS_AT_ONCE]].reshape(-1, rows.shape[1] * DIM)
            windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * DIM, axis=1)[:, ::STRIDE * DIM]
            responses = windows @ self.weights["filters"]
            places.append(responses.argmax(1))
            largest.append(np.take_along_axis(responses, places[-1][:, None], 1)[:, 0])
        return np.concatenate(largest), np.concatenate(places)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        active = np.maximum(pooled + w["bias"], 0)
        hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
        return active, hidden, hidden @ w["out"] + w["out_bias"]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the good class for each whole text; an empty text has a score like any other."""
        rows, first = chunks(texts)
        logit = self._head(np.maximum.reduceat(self._responses(rows)[0], first))[2] + self.shift
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def _gradients(self, rows: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        per_chunk, places = self._responses(rows)
        pooled = np.maximum.reduceat(per_chunk, first)
        active, hidden, logit = self._head(pooled)
        d_logit = ((1 / (1 + np.exp(-logit)) - label) / len(label)).astype(np.float32)
        d_hidden = np.outer(d_logit, w["out"]) * (hidden > 0)
        d_active = d_hidden @ w["hidden"].T * (active > 0)
        ends = np.append(first[1:], len(rows))
        best = np.stack([a + per_chunk[a:b].argmax(0) for a, b in zip(first, ends)])
        starts = np.take_along_axis(places, best, 0) * STRIDE
        seen = rows[best[..., None], starts[..., None] + np.arange(WIDTH)]
        d_embed = np.zeros_like(w["embed"])
        back = d_active[..., None, None] * w["filters"].T.reshape(FILTERS, WIDTH, DIM)
        np.add.at(d_embed, seen.ravel(), back.reshape(-1, DIM))
        windows = w["embed"][seen].reshape(len(label), FILTERS, WIDTH * DIM)
        return {"embed": d_embed, "filters": np.einsum("nf,nfk->kf", d_active, windows), "bias": d_active.sum(0),
                "hidden": active.T @ d_hidden, "hidden_bias": d_hidden.sum(0), "out": hidden.T @ d_logit,
                "out_bias": d_logit.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 900, batch: int = 32, rate: float = 4e-3) -> ByteConvNet:
        """Adam on cross-entropy; each batch holds all chunks of `batch` whole texts."""
        cut = [chunks([t])[0] for t in texts]
        g = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        var = {k: np.zeros_like(v) for k, v in self.weights.items()}
        left = np.zeros(0, int)
        for step in range(1, steps + 1):
            if not len(left):
                left = g.permutation(len(texts))
            pick, left = left[:batch], left[batch:]
            first = np.cumsum([0] + [len(cut[j]) for j in pick[:-1]])
            grads = self._gradients(np.concatenate([cut[j] for j in pick]), first, labels[pick])
            pace = rate * (1 - step / (steps + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for k, d in grads.items():
                mean[k] += 0.1 * (d - mean[k])
                var[k] += 0.001 * (d * d - var[k])
                self.weights[k] = (self.weights[k] - pace * mean[k] / (np.sqrt(var[k]) + 1e-8)).astype(np.float32)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> ByteConvNet:
    """Fit the network on at most `per_class` labelled texts of each class.

    `docs` has doc_id and text, `labels` doc_id and quality (0 or 1). Rows with
    a null id, text or label are left out; of repeated ids the largest label
    counts. The sample is the whole texts of the rows with the smallest hashes of
    their ids. The balanced sample's scores are shifted back to the class shares
    of all labels.
    With fewer than two classes every text scores the share of good labels.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)")
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")))
    share = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    good, bad = share.get(1, 0), share.get(0, 0)
    picked = None
    for value in (0, 1):
        part = known.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.union(part)
    sample = (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
              .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    net = ByteConvNet()
    y = np.array([r.quality for r in sample], np.float32)
    if good and bad and 0 < y.sum() < len(y):
        net.fit([r.text for r in sample], y)
        net.shift = float(np.log(good / bad) - np.log(y.sum() / (len(y) - y.sum())))
    else:
        net.weights["out"][:] = 0
        net.shift = float(np.log((good + 1) / (bad + 1)))
    return net


def score_quality(docs: DataFrame, net: ByteConvNet, column: str = "quality_score") -> DataFrame:
    """`docs` with the network's probability in `column` (replaced if it exists); null texts count as empty."""
    kept = docs.drop(column)
    schema = kept.select("*", F.lit(0.0).alias(column)).schema
    model = kept.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            steps = np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE, prepend=0)) if len(sizes) else []
            edges = sorted({0, *(int(i) for i in steps), *range(0, batch.num_rows, 512), batch.num_rows})
            for at, end in zip(edges, edges[1:]):
                part = batch.slice(at, end - at)
                scores = model.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, column])

    return kept.mapInArrow(run, schema)
