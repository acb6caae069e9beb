"""Replaces personal data by surrogates of the same type, format, script and gender.

A surrogate is drawn from a keyed hash of the detected value, so a value has the
same surrogate wherever it occurs and nobody without the key can trace it back.
Names are drawn word by word, so a person's surname stays the same with and
without the first name, and a name after a title is also replaced where it stands
alone in the same text.
A corpus-wide check finds surrogates that two values share or that are real
values themselves; those values draw again until all surrogates are distinct.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.bpe import slices
from basketry.llm.graph import written

_TITLES = {"f": "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Госпожа|Κυρία|السيدة|גברת", "m": "Mr|Monsieur|Herr|Señor|Sr|Господин|Κύριος|السيد|מר"}
_NAMES = tuple(f"{kind}name" for kind in _TITLES)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What counts as personal data; earlier kinds win where two would match.
PATTERN = re.compile("|".join((
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    rf"(?P<address>(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w]|\.\d))",
    r"(?P<account>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))",
    r"(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\)|\d{3}(?=[ .-]))[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w))",
    *(rf"(?<!\w)(?:{titles})\.? (?P<{kind}name>[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+(?: [^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+)?)" for kind, titles in _TITLES.items()))))
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
#: Vowels and consonants of the scripts whose names keep the place of their vowels; other scripts need none.
_LETTERS = ("aeiou", "bcdfghjklmnprstvwz", "аеиоу", "бвгдзклмнпрст", "αεηιου", "βγδζκλμνπρστ")
_VOWELS = dict.fromkeys("aàáâãäåæeèéêëiìíîïoòóôõöøuùúûüyýÿ", 0) | dict.fromkeys("аеёиоуыэюя", 2) | dict.fromkeys("αάεέηήιίοόυύωώ", 4)


@lru_cache(maxsize=None)
def _group(char: str) -> str:
    """Letters that may replace a small letter: other vowels or consonants, or in further scripts its neighbours in Unicode."""
    script = lambda c: unicodedata.name(c, "").partition(" ")[0]
    near = range(ord(char) & ~127, (ord(char) & ~127) + 128)
    if char in _VOWELS:
        return _LETTERS[_VOWELS[char]]
    if "а" <= char <= "ё" or "α" <= char <= "ω":
        return _LETTERS[3 if "а" <= char <= "ё" else 5]
    if script(char) == "LATIN":
        return _LETTERS[1]
    return "".join(c for c in map(chr, near) if c == char or unicodedata.category(c) in ("Ll", "Lo") and script(c) == script(char))


def normal(kind: str, value: str) -> str:
    """One spelling for all ways to write a value: digits only, or lower case."""
    return "".join(filter(str.isdigit, value)) if kind in ("phone", "account") else value.lower()


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a normal value; another `attempt` gives another one.

    Later attempts draw from more values, by longer names and numbers or fewer kept
    octets, so that any number of short values find surrogates of their own.
    """
    longer = lambda text, every: (text * (attempt // every))[:attempt // every] + text

    def draw(text: str) -> Iterator[int]:
        block = 0
        while True:
            yield from hashlib.blake2b(f"{kind}\0{text}\0{attempt}\0{block}".encode("utf-8", "replace"), key=key).digest()
            block += 1

    def letters(text: str, source: Iterator[int], ending: bool = False) -> str:
        last = len(text) - 1
        return "".join(str(next(source) % 10) if c.isdigit() else c if not c.isalpha() or ending and i == last and c in _VOWELS
                       else _group(c)[next(source) % len(_group(c))] for i, c in enumerate(text))

    source = draw(value)
    if kind == "email":
        name, _, host = value.partition("@")
        first, _, rest = host.partition(".")
        return f"{letters(longer(name, 4), source)}@{letters(first, draw('@' + host))}.{'.'.join(letters(p, draw('@' + rest)) for p in rest.split('.')[:-1]) or 'mail'}.example"
    if kind == "address":
        keep = value.split(".")[:2] if value.startswith(("10.", "192.168.", "127.")) and attempt < 12 else []
        if keep and attempt >= 4:
            keep = ["127" if keep[0] == "127" else "10"]
        return ".".join([*keep, *(str(1 + next(source) % 254) for _ in range(4 - len(keep)))])
    if kind == "phone":
        keep = max(0, len(value) - 10)
        return value[:keep] + letters(longer(value[keep:], 16), source)
    if kind == "account":
        drawn = value[0] + letters(value[1:], source)
        check = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10
        return next((drawn[:-1] + str(d) for d in range(10) if check(drawn[:-1] + str(d)) == 0)) if check(value) == 0 else drawn
    return letters(longer(value, 4), source, ending=True)


def poured(new: str, kind: str, old: str) -> str:
    """A surrogate in the format of the text it replaces: its separators, or its capitals."""
    if kind in ("phone", "account"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in old) + "".join(digits)
    if len(new) == len(old):
        return "".join(n.upper() if o.isupper() else n for n, o in zip(new, old))
    if kind in _NAMES:
        return " ".join(n.upper() if len(o) > 1 and o.isupper() else n.capitalize() for n, o in zip(new.split(" "), old.split(" ")))
    return new.upper() if old.isupper() else new


def _found(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, value, start and end of all personal data, in order; names count everywhere once a title introduces them."""
    found = [(m.lastgroup, m[m.lastgroup], *m.span(m.lastgroup)) for m in PATTERN.finditer(text)]
    named = {word: kind for kind, value, *_ in reversed(found) if kind in _NAMES for word in value.lower().split(" ")}
    if not named:
        return found
    out, done = [], 0
    for item in [*found, (None, None, len(text), len(text))]:
        words = _WORD.finditer(text, done, item[2])
        out += [(named[m[0].lower()], m[0], *m.span()) for m in words if m[0].lower() in named and not m[0][0].islower()]
        out.append(item)
        done = item[3]
    return out[:-1]


def _units(kind: str, value: str) -> list[tuple[str, str]]:
    """What gets a surrogate of its own: each word of a name, or the whole value."""
    return [("name", word) for word in value.lower().split(" ")] if kind in _NAMES else [(kind, normal(kind, value))]


def _redrawn(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, __text and `again`, a map from kind:value to the attempt that gives a surrogate of its own, where that is not the first."""
    schema = T.StructType([*docs.select("doc_id", "__text").schema, *(T.StructField(n, T.StringType()) for n in ("kind", "value"))])

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rows = [(i, *x) for i, t in enumerate(texts) for x in {u for kind, v, _, _ in _found(t or "") for u in _units(kind, v)}]
                at, kind, value = zip(*rows) if rows else ((), (), ())
                owner = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(owner), part.column("__text").take(owner),
                                                  pa.array(kind, pa.string()), pa.array(value, pa.string())], schema.names)

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(k, v, key, n) for k, v, n in zip(*(batch.column(c).to_pylist() for c in ("kind", "value", "attempt")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], [*batch.schema.names, "new"])

    seen = written(docs.select("doc_id", "__text", "text").mapInArrow(mentions, schema), "mentions")
    values = seen.select("kind", "value").distinct()
    now = written(values.withColumn("attempt", F.lit(0)).mapInArrow(drawn, "kind string, value string, attempt int, new string"), "surrogates")
    while True:
        order = F.row_number().over(W.partitionBy("kind", "new").orderBy("attempt", "value"))
        real = values.select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
        judged = now.withColumn("order", order).join(real, ["kind", "new"], "left").withColumn("clash", F.expr("order > 1 or real is not null"))
        if not judged.where("clash").limit(1).count():
            break
        again = judged.where("clash").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        now = written(judged.where("not clash").select("kind", "value", "attempt", "new").union(
            again.mapInArrow(drawn, "kind string, value string, attempt int, new string")), "surrogates")
    pair = F.struct(F.concat_ws(":", "kind", "value").alias("key"), F.col("attempt").alias("value"))
    return (seen.join(now.where("attempt > 0"), ["kind", "value"]).groupBy("doc_id", "__text")
            .agg(F.map_from_entries(F.collect_set(pair)).alias("again")))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with surrogates for all personal data in `text`, and `replaced`, the kind and place of each in the new text.

    Finds e-mail addresses, IPv4 addresses, account and card numbers, phone numbers
    and names after a title, with their other mentions in the same text. Names that
    no title introduces stay. `key` has 1 to 64 bytes. Values that differ keep
    different surrogates over all documents. Null texts stay null; all columns and
    rows of `docs` return, and a column named `replaced` is replaced.
    """
    docs = docs.drop("replaced").withColumn("__text", F.xxhash64("text"))
    again = _redrawn(docs.where("text is not null"), key)
    joined = docs.join(again, ["doc_id", "__text"], "left").select(*docs.columns, "again")
    places = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
    names = [c for c in docs.columns if c != "__text"]
    schema = T.StructType([*docs.select(*names).schema, T.StructField("replaced", places)])
    kind_of_places = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def one(text: str | None, attempts: dict[str, int]) -> tuple[str | None, list[dict]]:
        out, done, size, places = [], 0, 0, []
        for kind, value, start, end in _found(text or ""):
            new = poured(" ".join(surrogate(k, v, key, attempts.get(f"{k}:{v}", 0)) for k, v in _units(kind, value)), kind, value)
            out += [text[done:start], new]
            places.append({"kind": kind, "start": size + start - done, "length": len(new)})
            size, done = size + start - done + len(new), end
        return (text if text is None else "".join([*out, text[done:]])), places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                new, places = zip(*(one(t, dict(a or ())) for t, a in zip(texts, part.column("again").to_pylist())))
                columns = [pa.array(new, pa.string()) if n == "text" else part.column(n) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(places, kind_of_places)], schema.names)

    return joined.mapInArrow(run, schema)
