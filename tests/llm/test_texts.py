"""Tokens, packing, quality and language of whole texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm.bpe import WORD_FILE, decode_ids, encode_texts, encoder, read_tokenizer
from basketry.llm.language import identify_languages, learn_languages
from basketry.llm.packing import _best_fit, pack, pack_documents
from basketry.llm.quality import score_quality, train_quality_model
from tests.llm.conftest import DOCS, odd_rows, prose

# Made up for the test: contractions, case, accents, other scripts, control characters, special tokens, long words.
TEXTS = ["It's the dogs' 'sand, they'll we've", "É́clair ΣΑΣ İstanbul ǅ ½ x²", "<|endoftext|>ab<|startoftext|> <|ENDOFTEXT|>",
         "日本語 한국어 x y z \x85 \x1c\x1d a\x1cb", "a" * 300 + " hahahahaha ....!!!!", "\U0001f600‍ ﬁ 1²3 \x00", "", " \n ", None]


@pytest.fixture(scope="module")
def config() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer()


def test_encoding_equals_the_tokenizer_library(config, rnd):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE))
    letters = "abcdeghilnorstu'.,ñéüß 1-"
    texts = TEXTS + ["".join(rnd.choice(letters) for _ in range(400)) for _ in range(300)]
    for text, ids in zip(texts, encoder(config).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_encode_and_decode_columns(spark, config):
    plain = Tokenizer.from_str(config)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, decoded string")
    rows = decode_ids(encode_texts(docs, config), config).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == plain.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), config).count() == 0


def test_packing_is_gapless_and_whole(spark, config, rnd):
    rows = odd_rows() + [(i, prose(rnd, rnd.choice((3, 40, 200, 900))), "en", "s") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    packed = pack_documents(docs, config, capacity=512, end_id=1).collect()
    plain = Tokenizer.from_str(config)
    want = sorted(plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows)
    by_row, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and r.start == 512 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
        by_row[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert sum(len(x) for x in want) == sum(r.length for r in packed)
    assert [t for _, x in sorted(by_row[5]) for t in x] == plain.encode(rows[len(odd_rows()) + 5][1], add_special_tokens=False).ids + [1]
    assert len(sequences) <= 1.03 * sum(map(len, want)) / 512 + 1
    assert pack_documents(docs.limit(0), config).count() == 0


def test_many_equal_short_texts_pack_at_once():
    """819 pieces of five tokens fill a sequence of 4096, so 16,384 take 21; one longer piece among them changes nothing."""
    assert len(pack(np.full(16384, 5), 4096)) == 21
    assert len(pack(np.append(np.full(16384, 5), 6), 4096)) == 21
    assert pack(np.zeros(0, np.int64), 4096) == []


def test_small_cases_reach_the_optimum():
    """Against the fewest sequences that any order of first fit needs, which is the optimum."""
    from itertools import permutations
    g = np.random.default_rng(6)
    extra = 0
    for _ in range(40):
        sizes = g.integers(20, 70, 6)
        best = 6
        for order in permutations(sizes.tolist()):
            left = []
            for size in order:
                at = next((i for i, gap in enumerate(left) if gap >= size), None)
                if at is None:
                    left.append(100 - size)
                else:
                    left[at] -= size
            best = min(best, len(left))
        extra += len(pack(sizes, 100)) - best
    assert extra == 0


def test_local_search_empties_sequences():
    g, saved = np.random.default_rng(2), 0
    for _ in range(300):
        sizes = g.integers(15, 60, 24)
        start, bins = _best_fit(sizes, 100), pack(sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(24)) and all(sizes[b].sum() <= 100 for b in bins)
        assert len(bins) <= len(start)
        saved += len(start) - len(bins)
    assert saved > 0


def test_quality_separates_junk(spark, rnd):
    """Clean prose against made-up junk: symbols after every word, capitals, and repeated words."""
    def text(good: bool) -> str:
        words = prose(rnd, 60).split()
        if good:
            return " ".join(words) + "."
        return rnd.choice((" ".join(w + "%%%" for w in words), " ".join(w.upper() + "!!" for w in words), " ".join(np.repeat(words, 6))))
    rows = [(i, text(i % 3 > 0), "en", "s") for i in range(450)]
    docs = spark.createDataFrame(rows + odd_rows(), DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    net = train_quality_model(docs, labels)
    scored = score_quality(docs.withColumnRenamed("source", "quality_score"), net).collect()
    assert len(scored) == len(rows) + len(odd_rows()) and all(0 <= r.quality_score <= 1 for r in scored)
    held_out = [(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 450]
    assert sum(held_out) >= 0.95 * len(held_out)
    no_labels = train_quality_model(docs, labels.limit(0))
    assert {r.quality_score for r in score_quality(docs, no_labels).collect()} == {0.5}


def test_quality_learns_from_whole_texts(spark, rnd):
    """Made-up long texts that differ only in a passage far from their start, middle and end."""
    def text(good: bool) -> str:
        parts = [prose(rnd, 700), prose(rnd, 60) if good else " ".join(w.upper() + "!!" for w in prose(rnd, 60).split()), prose(rnd, 2300)]
        return " ".join(parts)
    docs = spark.createDataFrame([(i, text(i % 2 > 0), "en", "s") for i in range(120)], DOCS)
    net = train_quality_model(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int"))
    scored = [r for r in score_quality(docs, net).collect() if r.doc_id >= 80]
    assert len(scored) == 40 and sum((r.quality_score >= 0.5) == (r.doc_id % 2 > 0) for r in scored) >= 38


def test_language_shares(spark):
    rnd = random.Random(3)
    # Two made-up languages with syllables of their own.
    speak = lambda parts, n: " ".join("".join(rnd.choices(parts, k=3)) for _ in range(n))
    one, two = ("ka", "ki", "mo", "ta"), ("esch", "ung", "lic", "oeb")
    rows = [(i, speak(one if i % 2 else two, 40), "aa" if i % 2 else "bb", "s") for i in range(200)]
    docs = spark.createDataFrame(rows + odd_rows(), DOCS)
    names, model = learn_languages(docs.where("doc_id < 150"))
    assert names == ["aa", "bb"]
    tests = spark.createDataFrame([(1, speak(one, 30)), (2, speak(two, 30)), (3, speak(one, 60) + " " + speak(two, 30)), (4, None), (5, "12 ! ² ½ ①"), (6, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(tests, names, model).collect()}
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred) == ("aa", "bb", "aa")
    assert set(got[3].lang_shares) == {"aa", "bb"} and 0.5 < got[3].score < 0.8
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (4, 5, 6))
    assert learn_languages(docs.limit(0))[0] == []
