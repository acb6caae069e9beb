"""Removes repeated lines across documents: exact ones and those whose shingle sets are similar.

An exact set-similarity join over the distinct lines of the corpus. A line's
tokens are its runs of words, ordered from rare to common. Two lines that reach
the similarity share a token in their short prefixes, so lines meet through these
alone. Lines that meet directly or over others form a family; within a family,
prefix, positional and length filters leave few pairs, and whole sets decide. Of
similar lines the first in (doc_id, line) order stays, later ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from basketry.llm.bpe import slices
from basketry.llm.graph import components, written
from basketry.llm.members import among, bitmap
from basketry.llm.shingles import combine, combine_all, mix, word_hashes

#: Hashed counters that rank tokens by rarity.
COUNTERS = 1 << 15
#: Documents whose prefixes are matched in one task, and lines of a family compared at once.
DOCS_PER_BUCKET, BLOCK = 4000, 4096
SLICE = 1 << 20


class Lines:
    """The lines of some texts that have words, and their tokens in order; a line of fewer than `width` words has one, all of it."""

    def __init__(self, texts: list[str | None], width: int):
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        joined = b"\n".join(data)
        starts, words = word_hashes(joined)
        breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        tokens = combine(words, width)
        n = len(tokens)
        inside = line[:n] == line[width - 1:] if n else np.zeros(0, bool)
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        count = np.diff(np.append(begin, len(line)))
        begin, count = begin[count < width], count[count < width]
        at = line[:n][inside]
        between = np.searchsorted(at, line[begin])
        self.tokens = np.insert(tokens[inside], between, combine_all(words, begin, count))
        at = np.insert(at, between, line[begin])
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, int)
        self.row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
        doc_breaks = np.cumsum([len(d) + 1 for d in data])
        first_line = np.concatenate([[0], np.searchsorted(breaks, doc_breaks[:-1] - 1) + 1])
        number = at[first]
        self.doc = np.searchsorted(first_line, number, "right") - 1
        self.number = number - first_line[self.doc]
        sums = np.add.reduceat(mix(self.tokens ^ np.uint64(0x2545F4914F6CDD1D)), first) if len(first) else self.tokens
        self.key = sums.view(np.int64)

    def keep(self, wanted: np.ndarray) -> None:
        """Leaves the other lines without tokens."""
        chosen = wanted[self.row]
        self.tokens, self.row = self.tokens[chosen], self.row[chosen]


def _places(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, __text, line and key of every line; the last rows of each task, without an id, hold its token counters (line, key)."""
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("__text", "line", "key"))])
    id_type = to_arrow_type(schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part, texts in slices(batch, "text", SLICE):
                lines = Lines(texts, width)
                total += np.bincount((lines.tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                owner = pa.array(lines.doc)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(owner), part.column("__text").take(owner),
                                                  pa.array(lines.number.astype(np.int64)), pa.array(lines.key)], schema.names)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(at), id_type), pa.nulls(len(at), pa.int64()), pa.array(at), pa.array(total[at])],
                                         schema.names)

    return docs.mapInArrow(run, schema)


def _counts(places: DataFrame) -> np.ndarray:
    """How often tokens occur over all documents, by hashed counter."""
    found = places.where("doc_id is null").groupBy("line").agg(F.sum("key").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[found.column("line").to_numpy()] = found.column("n").to_numpy()
    return out


def _sorted_sets(lines: Lines, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line row, token, place) of each line's distinct tokens, from rare to common."""
    rarity = np.log2(counts[(lines.tokens % np.uint64(COUNTERS)).astype(np.int64)] + 1).astype(np.uint64)
    bits = np.uint64(6 + int(lines.row[-1] if len(lines.row) else 0).bit_length())
    order = np.argsort(lines.row.astype(np.uint64) << (np.uint64(70) - bits) | rarity << (np.uint64(64) - bits) | lines.tokens >> bits)
    row, token = lines.row[order], lines.tokens[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (token[1:] != token[:-1])]) if len(row) else np.zeros(0, bool)
    row, token = row[new], token[new]
    return row, token, np.arange(len(row)) - np.searchsorted(row, row)


#: What a line sends for each prefix token: half the token, and in the first round the part of the line's key that a bitmap
#: needs, in the second its key, the size of its set and the parities of its tokens over 256 hashed places.
_FIRST = np.dtype([("token", "<u4"), ("key", "<u4")])
_SECOND = np.dtype([("token", "<u4"), ("key", "<i8"), ("size", "<u4"), ("parity", "<u8", 4)])
#: Lines with one token that are compared in step with all others; those of more common tokens are taken one by one.
NEXT = 8


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked key with the smallest one it reaches here, so that a task sends one edge per key and not one per pair."""
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(keys))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, low)
        root = root[root]
    return keys[root != np.arange(len(keys))], keys[root][root != np.arange(len(keys))]


def _parities(row: np.ndarray, token: np.ndarray, lines: int) -> np.ndarray:
    """256 bits per line: whether an odd number of its distinct tokens falls on each place.

    Two sets of d differing tokens have at most d differing bits.
    """
    odd = np.bincount(row * 256 + (token >> np.uint64(56)).astype(np.int64), minlength=lines * 256) & 1
    return np.packbits(odd.astype(np.uint8).reshape(lines, 256), axis=1).view("<u8")


def _may_match(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """False only where sizes or parities rule out that two lines reach the similarity."""
    m, n = a["size"].astype(np.int64), b["size"].astype(np.int64)
    near = (100 * np.minimum(m, n) >= percent * np.maximum(m, n)) & (a["key"] != b["key"])
    differing = np.bitwise_count(a["parity"] ^ b["parity"]).sum(axis=-1, dtype=np.int64)
    return near & (differing * (100 + percent) <= (100 - percent) * (m + n))


def links(entries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines that share a token and may match. Lines already linked over others are not compared again."""
    entries = entries[np.lexsort((entries["key"], entries["token"]))]
    token, found = entries["token"], [(np.zeros(0, np.int64),) * 2]
    for d in range(1, NEXT + 1):
        at = np.flatnonzero(token[d:] == token[:-d])
        at = at[_may_match(entries[at], entries[at + d], percent)]
        found.append((entries["key"][at], entries["key"][at + d]))
    _, first, count = np.unique(token, return_index=True, return_counts=True)
    for begin, size in zip(first[count > NEXT + 1], count[count > NEXT + 1]):
        group = entries[begin:begin + size]
        root = np.arange(size)
        for i in range(size):
            others = np.flatnonzero(root != root[i])
            near = others[_may_match(group[i], group[others], percent)]
            if len(near):
                found.append((np.full(len(near), group["key"][i]), group["key"][near]))
                root[np.isin(root, root[near])] = root[i]
    return tuple(map(np.concatenate, zip(*found)))


def _families(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(node, component) of the lines that may match another one, directly or over others.

    Two rounds over the prefix tokens. The first finds the lines that share one at
    all, with eight bytes a token. The second compares these lines by size and parity.
    """
    buckets = max(1, -(-docs.count() // DOCS_PER_BUCKET))
    context = docs.sparkSession.sparkContext

    def sent(kind: np.dtype, shared) -> DataFrame:
        def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_counts, wanted = shared.value
            for batch in batches:
                held = [np.zeros(0, kind)]
                for _, texts in slices(batch, "text", SLICE):
                    lines = Lines(texts, width)
                    if wanted is not None:
                        lines.keep(among(lines.key, wanted))
                    row, token, place = _sorted_sets(lines, own_counts)
                    size = np.bincount(row, minlength=len(lines.key))
                    keep = place <= (size - -(-size * percent // 100))[row]
                    entries = np.zeros(keep.sum(), kind)
                    entries["token"] = token[keep] >> np.uint64(32)
                    entries["key"] = lines.key[row[keep]] if wanted is not None else lines.key[row[keep]].astype(np.uint32)
                    if wanted is not None:
                        entries["size"], entries["parity"] = size[row[keep]], _parities(row, token, len(lines.key))[row[keep]]
                    held.append(entries)
                entries = np.concatenate(held)
                entries = entries[np.unique(mix(entries["token"].astype(np.uint64)) ^ entries["key"].astype(np.uint64), return_index=True)[1]]
                bucket = entries["token"] % np.uint32(buckets)
                order = np.argsort(bucket, kind="stable")
                names, first = np.unique(bucket[order], return_index=True)
                parts = np.split(entries[order], first[1:]) if len(names) else []
                yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())],
                                                 ["bucket", "entries"])
        return docs.select("text").mapInArrow(prefixes, "bucket long, entries binary")

    def company(table: pa.Table) -> pa.Table:
        pairs = np.unique(np.frombuffer(b"".join(table.column("entries").to_pylist()), "<u8"))  # the token is the lower half
        token = pairs.astype(np.uint32)
        pairs = pairs[np.argsort(token, kind="stable")]
        token = pairs.astype(np.uint32)
        same = np.concatenate([[False], token[1:] == token[:-1], [False]])
        return pa.table({"key": np.unique(pairs[same[1:] | same[:-1]] >> np.uint64(32)).astype(np.int64)})

    def meet(table: pa.Table) -> pa.Table:
        keys, roots = _roots(*links(np.frombuffer(b"".join(table.column("entries").to_pylist()), _SECOND), percent))
        return pa.table({"a": keys, "b": roots})

    together = sent(_FIRST, context.broadcast((counts, None))).groupBy("bucket").applyInArrow(company, "key long")
    wanted = bitmap(together, F.col("key"))
    return components(sent(_SECOND, context.broadcast((counts, wanted))).groupBy("bucket").applyInArrow(meet, "a long, b long"))


def later_matches(first: list[tuple], sets: list[np.ndarray], percent: int, later_only: np.ndarray | None = None) -> np.ndarray:
    """True for each line with a similar one of earlier `first` place; tokens stand in one common order.

    With `later_only` (0 or 1 per line), only lines of different values are compared.
    """
    out = np.zeros(len(sets), bool)
    index: dict[int, list[tuple[int, int]]] = {}
    members = [set(s.tolist()) for s in sets]
    for i in sorted(range(len(sets)), key=lambda i: (len(sets[i]), first[i])):
        size = len(sets[i])
        seen: set[int] = set()
        prefix = sets[i][:size - -(-size * percent // 100) + 1].tolist()
        for place, token in enumerate(prefix):
            for j, other_place in index.get(token, ()):
                other = len(sets[j])
                least = -(-percent * (size + other) // (100 + percent))
                if j in seen or 100 * other < percent * size or 1 + min(size - place, other - other_place) - 1 + min(place, other_place) < least:
                    continue
                seen.add(j)
                late = i if first[j] < first[i] else j
                if out[late] or later_only is not None and later_only[i] == later_only[j]:
                    continue
                common = len(members[i] & members[j])
                out[late] = 100 * common >= percent * (size + other - common)
        for place, token in enumerate(prefix):
            index.setdefault(token, []).append((i, place))
    return out


def _similar(docs: DataFrame, families: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(key, late) for the lines of families (key, component, first) that have a similar earlier line."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, bitmap(families, F.col("key"))))
    tasks = max(1, families.count() // BLOCK)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_counts, wanted = shared.value
        for batch in batches:
            for _, texts in slices(batch, "text", SLICE):
                lines = Lines(texts, width)
                keys, one = np.unique(lines.key, return_index=True)
                once = np.zeros(len(lines.key), bool)
                once[one[among(keys, wanted)]] = True
                lines.keep(once)
                row, token, _ = _sorted_sets(lines, own_counts)
                ends = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(lines.key[row[ends[:-1]]]), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(token.view(np.int64)))], ["key", "tokens"])

    found = docs.select("text").mapInArrow(sets, "key long, tokens array<long>").groupBy("key").agg(F.first("tokens").alias("tokens"))
    sizes = families.groupBy("component").count().where(F.col("count") > 2 * BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
    members = (families.join(found, "key").join(sizes, "component", "left").withColumn("blocks", blocks)
               .withColumn("own", F.pmod(F.col("key"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
               .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("component", F.lit(tasks))).otherwise(F.col("component")))
               .select("task", "component", "low", "high", "own", "key", "first.*", "tokens"))

    def verify(table: pa.Table) -> pa.Table:
        rows: dict[int, list[int]] = {}
        for i, component in enumerate(table.column("component").to_pylist()):
            rows.setdefault(component, []).append(i)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        first = list(zip(table.column("doc_id").to_pylist(), table.column("line").to_pylist()))
        ends = np.cumsum(pc.list_value_length(table.column("tokens")).to_numpy())
        sets = np.split(pc.list_flatten(table.column("tokens")).to_numpy(), ends[:-1])
        own, key = table.column("own").to_numpy(), table.column("key").to_numpy()
        late = np.zeros(len(key), bool)
        for members in rows.values():
            late[members] = later_matches([first[i] for i in members], [sets[i] for i in members], percent,
                                          None if low == high else own[members] == high)
        return pa.table({"key": key[late]})

    return members.groupBy("task", "low", "high").applyInArrow(verify, "key long").distinct().withColumn("late", F.lit(True))


def remove_repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without the lines that repeat or resemble an earlier line, plus `removed_lines`, their numbers from 0.

    Lines end at line feeds and are compared by their sets of `width`-word runs
    (A-Z as a-z); a Jaccard similarity of `percent` or more counts. Lines with fewer
    than `width` words go when all their words repeat an earlier line. Blank lines
    always stay, and so do rows with a null id or text. A document
    that loses all its lines keeps an empty text. Rows with equal ids and texts tie:
    they lose a line only to another row. All columns of `docs` return.
    """
    docs = docs.drop("removed_lines").withColumn("__text", F.xxhash64("text"))
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "__text", "text")
    places = written(_places(known, width), "lines")
    counts, rows = _counts(places), places.where("doc_id is not null")
    at = F.struct("doc_id", "line")
    firsts = written(rows.groupBy("key").agg(F.min(at).alias("first"), F.count("*").alias("times")), "first_lines")
    families = _families(known, counts, width, percent).withColumnRenamed("node", "key").join(firsts.drop("times"), "key")
    families = written(families, "line_families")
    late = written(_similar(known, families, counts, width, percent), "late_lines")
    goes = firsts.join(late, "key", "left").where("late or times > 1").select("key", "first", "late")
    removed = (rows.join(goes, "key").where(F.col("late").isNotNull() | (at != F.col("first"))).groupBy("doc_id", "__text")
               .agg(F.collect_set(F.col("line").cast("int")).alias("removed_lines")))
    removed = written(removed, "removed_lines")
    stays = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    names = [c for c in docs.columns if c != "__text"]
    return (docs.join(removed, ["doc_id", "__text"], "left").withColumn("text", text)
            .select(*names, F.coalesce(F.array_sort("removed_lines"), F.array().cast("array<int>")).alias("removed_lines")))
