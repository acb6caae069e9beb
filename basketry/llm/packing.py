"""Packs tokenised documents into training sequences of a fixed size.

Every document ends with an end token. Documents longer than a sequence are cut
into full pieces; all other pieces are dealt evenly into groups of some
thousands, whatever their ids, and each group is packed by itself: a best-fit
start, then a local search that moves and exchanges pieces between underfull
sequences so that the sum of squared fills grows until sequences fall empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.bpe import encoder, slices

#: Documents packed together; each group leaves at most about one sequence partly empty.
GROUP_DOCS = 16384
FULL_PER_GROUP = 512
#: The emptiest sequences, which give pieces away in each round of the local search; all fuller ones take.
GIVERS = 32
_BINS = 1 << 20


def _best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Largest pieces first, each into the fullest sequence that has room."""
    bins: list[list[int]] = []
    by_gap: dict[int, list[int]] = {}
    gaps = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
            bins[at].append(i)
        else:
            gap, at = capacity, len(bins)
            bins.append([i])
        left = gap - size
        by_gap.setdefault(left, []).append(at)
        gaps |= 1 << left
    return bins


def _choices(members: list[int], sizes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One and two of `members` for every sum of sizes they can have, smallest first.

    Pieces of one size do equally well, so two of each are enough. A sequence holds
    few different sizes, however many pieces.
    """
    alike: dict[int, list[int]] = {}
    for i in members:
        alike.setdefault(int(sizes[i]), []).append(i)
    some = [i for same in alike.values() for i in same[:2]]
    sums = {int(sizes[i]): (i,) for i in some}
    for k, a in enumerate(some):
        for b in some[k + 1:]:
            sums.setdefault(int(sizes[a] + sizes[b]), (a, b))
    order = sorted(sums)
    return np.array(order, np.int64), [sums[x] for x in order]


def _exchange(giver: list[int], taker: list[int], gap: int, sizes: np.ndarray) -> bool:
    """The move, one-for-one or two-for-one exchange that fills `taker` most, if any does."""
    give, gives = _choices(giver, sizes)
    take, takes = _choices(taker, sizes)
    take, takes = np.concatenate([[0], take]), [(), *takes]
    at = np.searchsorted(take, give - gap)
    at = np.minimum(at, len(take) - 1)
    gain = np.where((take[at] >= give - gap) & (take[at] < give), give - take[at], 0)
    best = int(gain.argmax())
    if gain[best] <= 0:
        return False
    out, back = gives[best], takes[at[best]]
    giver[:] = [i for i in giver if i not in out] + list(back)
    taker[:] = [i for i in taker if i not in back] + list(out)
    return True


def pack(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of `sizes` by sequence; no sequence holds more than `capacity`."""
    bins = _best_fit(sizes, capacity)
    most = int(np.searchsorted(np.cumsum(np.sort(sizes)), capacity, "right"))  # pieces that one sequence can hold at all
    fewest = max(-(-int(sizes.sum()) // capacity), -(-len(sizes) // max(most, 1)))
    fill = lambda members: int(sizes[members].sum())
    changed = True
    while changed and len(bins) > fewest:
        changed = False
        bins.sort(key=fill, reverse=True)
        for at in range(len(bins) - 1, max(0, len(bins) - GIVERS), -1):
            giver = bins[at]
            for taker in bins[:at]:
                while giver and fill(giver) <= fill(taker) < capacity and _exchange(giver, taker, capacity - fill(taker), sizes):
                    changed = True
        bins = [b for b in bins if b]
    return bins


def pack_documents(docs: DataFrame, config: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their token ids and their places in sequences.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids (little-endian 32-bit integers), sequence_id and offset. `config`
    is a tokenizer's JSON text. A null or empty text is one piece, its end token.
    Rows with equal or null ids are packed like any others; columns other than
    doc_id and text are left out; no rows give no rows.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    shared = docs.sparkSession.sparkContext.broadcast(config)
    end = np.uint32(end_id).tobytes()
    id_type = docs.schema["doc_id"].dataType
    fields = [T.StructField("doc_id", id_type), *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length")),
              T.StructField("ids", T.BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = encoder(shared.value), TaskContext.get().partitionId()
        seen = full = 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rows = []
                for at, ids in enumerate(own.encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own_ids = ids[4 * start:4 * (start + capacity)]
                        if len(own_ids) == 4 * capacity:
                            group = -1 - (task << 22) - full // FULL_PER_GROUP
                            full += 1
                        else:
                            group = (task * 7919 + seen) % groups
                            seen += 1
                        rows.append((at, piece, start, len(own_ids) // 4, own_ids, group))
                owner, *rest = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner)), *(pa.array(v, k) for v, k in zip(rest, kinds))],
                    ["doc_id", "piece", "start", "length", "ids", "group"])

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows.column("length").to_numpy()
        sequence, offset = np.zeros((2, len(sizes)), np.int64)
        for k, members in enumerate(pack(sizes, capacity)):
            sequence[members] = key[0].as_py() * _BINS + k
            offset[members] = np.cumsum(sizes[members]) - sizes[members]
        return (rows.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    pieces = docs.select("doc_id", "text").mapInArrow(cut, T.StructType([*fields, T.StructField("group", T.LongType())]))
    placed = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.groupBy(F.col("group")).applyInArrow(place, placed)
