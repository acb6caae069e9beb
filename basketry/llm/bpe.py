"""Byte-pair encoding of whole texts through a trie of distinct words, and decoding.

Tokenizers that drop white space encode every word by itself, so a batch of
texts needs one encoding per distinct word. The distinct words are put into a
trie and every node keeps the last token of its prefix's encoding. A prefix ends
in exactly one token that stays apart from the last token before it, so a node
needs only the states above it, and words that share a prefix share the work.
States pass from each node to its children, NumPy taking the nodes of one depth
together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

WORD_FILE = "word_bpe_49k.json"
#: Words remembered between batches, and characters of text encoded at once.
REMEMBERED_WORDS = 600_000
SLICE_CHARS = 4_000_000
#: Longer words, which share few prefixes, are left to the tokenizer itself.
LONG_WORD = 48
#: White space as tokenizers know it: without four control characters that str.split() adds.
_BLANK = re.compile(r"[^\S\x1c-\x1f]+")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, from `path` or from the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as f:
        return f.read()


#: Lower-case texts of ASCII and Latin-1 letters: NFC leaves them as they are, and every library has the same classes for them.
_LETTERS = "[a-zß-öø-ÿ]"
_COMMON = re.compile("[\\t\\n\\r -~ß-öø-ÿ]*")


class MergeTable:
    """Merge ranks of a BPE model, and whether two tokens stay apart when their strings meet."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.known: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that lie at one end of `token` while it forms, each with the rank of the merge that takes it."""
        out, taken = [(token, len(self.rank))], self.parts.get(token)
        while taken:
            out.append((taken[side], taken[2]))
            taken = self.parts.get(taken[side])
        return out

    def apart(self, left: int, right: int) -> bool:
        """True if no merge joins the two across their border before it would form them."""
        return not any((rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                       for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))

    def all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`apart` for many pairs; answers are remembered."""
        known, keys = self.known, (left.astype(np.int64) << 32 | right).tolist()
        for key in set(keys).difference(known):
            known[key] = key >= 0 and self.apart(key >> 32, key & 0xFFFFFFFF)
        return np.fromiter(map(known.__getitem__, keys), bool, len(keys))


class Suffixes:
    """Automaton over the vocabulary: after reading some bytes, all tokens that end them, longest first.

    Tokens inside a word and tokens that close one are kept apart (`inner`, `final`).
    """

    def __init__(self, tokens: list[tuple[bytes, int, bool]]):
        steps: list[dict[int, int]] = [{}]
        ends: tuple[list, list] = ([[]], [[]])
        for text, i, closes in tokens:
            at = 0
            for byte in text:
                at = steps[at].setdefault(byte, len(steps))
                if at == len(steps):
                    steps.append({})
                    ends[0].append([])
                    ends[1].append([])
            ends[closes][at].append((len(text), i))
        back = [0] * len(steps)
        queue = list(steps[0].values())
        for at in queue:
            for own in ends:
                own[at] += own[back[at]]
            for byte, to in steps[at].items():
                up = back[at]
                while byte not in steps[up] and up:
                    up = back[up]
                back[to] = steps[up].get(byte, 0)
                queue.append(to)
        edges = np.array(sorted((at << 8 | byte, to) for at, step in enumerate(steps) for byte, to in step.items()))
        self.edges, self.targets, self.back = edges[:, 0].copy(), edges[:, 1].copy(), np.array(back)
        self.inner, self.final = map(self._table, ends)

    @staticmethod
    def _table(ends: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.cumsum([0] + [len(e) for e in ends]),
                np.array([pair for own in ends for pair in own] + [(0, -1)], np.int64))

    def read(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state after one more byte for each of many states."""
        out, todo, at = np.zeros(len(states), np.int64), np.arange(len(states)), states
        while len(todo):
            key = at << 8 | symbols[todo]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[place] == key
            out[todo[found]] = self.targets[place[found]]
            go_on = ~found & (at > 0)
            todo, at = todo[go_on], self.back[at[go_on]]
        return out


class WordEncoder:
    """Encodes texts as `tokenizers` does without special tokens added, for models that drop white space."""

    def __init__(self, config: str):
        parsed = json.loads(config)
        model, end = parsed["model"], parsed["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not end or model.get("dropout"):
            raise ValueError("a BPE tokenizer with an end-of-word suffix and without dropout is needed")
        self.tokenizer = Tokenizer.from_str(config)
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        plain = {c: ord(c) for c in alphabet if ord(c) < 256}
        self.byte = plain | dict(zip((c for c in alphabet if ord(c) > 255), sorted(set(range(256)) - set(plain.values()))))
        tokens = []
        for token, i in model["vocab"].items():
            closes = token.endswith(end) and token != end
            text = token[:-len(end)] if closes else token
            if all(c in self.byte for c in text):
                tokens.append((self._bytes(text), i, closes))
        self.merges, self.suffixes = MergeTable(model), Suffixes(tokens)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.cut = _common_cut(parsed)
        self.words: dict[str, bytes] = {}

    def _bytes(self, visible: str) -> bytes:
        return bytes(map(self.byte.__getitem__, visible))

    def encode_trie(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each of the sorted distinct pieces of words."""
        sizes = np.array([len(p) for p in pieces])
        n, deepest = len(pieces), int(sizes.max())
        symbols = np.array(pieces, f"S{deepest}").view(np.uint8).reshape(n, deepest).astype(np.int64)
        equal = np.cumprod(symbols[1:] == symbols[:-1], axis=1).sum(1)
        shared = np.concatenate([[0], np.minimum(equal, np.minimum(sizes[1:], sizes[:-1]) - 1)])
        # Of each depth and row: the row that made the node, and that node's automaton state, last token and its start.
        maker, state, last, start = np.zeros((4, deepest + 1, n), np.int32)
        last[0] = -1

        def ending(rows: np.ndarray, depth: int, states: np.ndarray, table: tuple) -> tuple[np.ndarray, np.ndarray]:
            """The one token that ends each node's prefix and stays apart from the token before it."""
            token, begins = np.zeros((2, len(rows)), np.int64)
            todo, at = np.arange(len(rows)), table[0][states]
            while len(todo):
                if (at >= table[0][states[todo] + 1]).any():
                    raise ValueError("the vocabulary lacks a single byte")
                size, own = table[1][at].T
                before = depth - size
                left = last[before, maker[before, rows[todo]]]
                fits = (before == 0) | self.merges.all_apart(left, own)
                token[todo[fits]], begins[todo[fits]] = own[fits], before[fits]
                todo, at = todo[~fits], at[~fits] + 1
            return token, begins

        closing, closing_start = np.zeros((2, n), np.int64)
        for depth in range(1, deepest + 1):
            above = lambda rows: state[depth - 1, maker[depth - 1, rows]].astype(np.int64)
            new = np.flatnonzero((sizes > depth) & (shared < depth))
            if len(new):
                state[depth, new] = now = self.suffixes.read(above(new), symbols[new, depth - 1])
                last[depth, new], start[depth, new] = ending(new, depth, now, self.suffixes.inner)
                maker[depth, new] = new
                np.maximum.accumulate(maker[depth], out=maker[depth])
            done = np.flatnonzero(sizes == depth)
            if len(done):
                now = self.suffixes.read(above(done), symbols[done, depth - 1])
                closing[done], closing_start[done] = ending(done, depth, now, self.suffixes.final)
        columns, rows, at = [closing], np.arange(n), closing_start
        counts = np.ones(n, np.int64)
        while (at > 0).any():
            owner = maker[at, rows]
            columns.append(np.where(at > 0, last[at, owner], -1))
            counts += at > 0
            at = np.where(at > 0, start[at, owner], 0)
        ids = np.stack(columns[::-1], axis=1)
        flat = ids[ids >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum(counts)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: set[str], words: set[str], special: bool) -> None:
        """Encode what was not seen lately: pieces, and words that the tokenizer's own rules still have to cut."""
        known, cuts = self.words, {}
        visible = {p: p.encode() for p in pieces}
        for word in words:
            if not word or len(word) > LONG_WORD or special and self.special.search(word):
                known[word] = self._whole(word)
            else:
                text = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
                cuts[word] = [self._bytes(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        for piece in [p for p, b in visible.items() if len(b) > LONG_WORD]:
            del visible[piece]
            known[piece] = self._whole(piece)
        order = sorted({*visible.values(), *(b for own in cuts.values() for b in own)})
        if order:
            ids = dict(zip(order, self.encode_trie(order)))
            known.update((p, ids[b]) for p, b in visible.items())
            known.update((w, b"".join([ids[b] for b in own])) for w, own in cuts.items())

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers; a null text has none.

        Common texts are cut into pieces at once, all others word by word.
        """
        special, split, pieces, words = False, [], set(), set()
        for text in texts:
            lower = (text or "").lower()
            marked = self.special.search(lower)
            if self.cut and not marked and _COMMON.fullmatch(lower):
                split.append(self.cut(lower))
                pieces.update(split[-1])
            else:
                special |= marked is not None
                split.append(_BLANK.split(text or ""))
                words.update(split[-1])
        new_pieces = pieces.difference(self.words)
        new_words = words.difference(self.words, new_pieces)
        if len(self.words) + len(new_pieces) + len(new_words) > REMEMBERED_WORDS:
            self.words = {w: self.words[w] for w in pieces | words if w in self.words}
        self._learn(new_pieces, new_words, special)
        get = self.words.__getitem__
        return [b"".join(map(get, own)) for own in split]


def _common_cut(config: dict):
    """How common words are cut, where the tokenizer lower-cases and then splits by one pattern; else None."""
    rules = (config.get("normalizer") or {}).get("normalizers", [])
    cuts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if ([r["type"] for r in rules] == ["NFC", "Replace", "Lowercase"] and rules[1]["pattern"] == {"Regex": r"\s+"}
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"] and re.search(r"\[[^]]*\\p\{L\}[^]]*\]", cuts[0]["pattern"].get("Regex", ""))
            and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["use_regex"]):
        pattern = cuts[0]["pattern"]["Regex"].replace(r"[\p{L}]", _LETTERS).replace(r"[\p{N}]", "[0-9]")
        pattern = pattern.replace(r"\p{L}", _LETTERS[1:-1]).replace(r"\p{N}", "0-9")
        letters = _LETTERS + "+"
        before, found, after = pattern.partition("|" + letters)
        if found and all(p[:1] == "'" for p in before.split("|")):
            pattern = f"{letters}|{before}{after}"  # no text matches both, and most pieces are letters
        return re.compile(pattern).findall
    return None


@lru_cache(maxsize=1)
def encoder(config: str) -> WordEncoder:
    """One encoder for each Python worker; later tasks find its words again."""
    return WordEncoder(config)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Parts of `batch` with about `most` bytes or list items in `column` each, and the column's values."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    total = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most, "right")))
        part = batch.slice(start, end - start)
        yield part, part.column(column).to_pylist()
        start = end


def encode_texts(docs: DataFrame, config: str, column: str = "ids") -> DataFrame:
    """`docs` with the token ids of `text` in `column` (array of int; empty for null or blank texts).

    `config` is a tokenizer's JSON text. An existing column of that name is replaced.
    """
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema, T.StructField(column, T.ArrayType(T.IntegerType(), False))])
    shared = kept.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = own.encode(texts)
                ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, column])

    return kept.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, config: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """`rows` with the text of the token ids in `column`, special tokens included; null ids decode to an empty text."""
    kept = rows.drop(column)
    schema = T.StructType([*kept.schema, T.StructField(column, T.StringType())])
    shared = kept.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            for part, values in slices(batch, ids, SLICE_CHARS // 8):
                if tokenizer.decoder is None:
                    texts = [" ".join(map(names.__getitem__, v or ())) for v in values]
                else:
                    texts = tokenizer.decode_batch([v or [] for v in values], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, column])

    return kept.mapInArrow(run, schema)


def ids_text(ids: str = "ids"):
    """Column: decimal ids joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")
