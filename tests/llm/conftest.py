"""The shared session of the suite, and made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

from tests.conftest import scratch, sf0001, spark

__all__ = ["scratch", "sf0001", "spark"]

DOCS = "doc_id long, text string, lang string, source string"


def prose(rnd: random.Random, words: int, stem: str = "") -> str:
    """Invented words, so that unrelated texts share no runs of words."""
    return " ".join(stem + "".join(rnd.choice(("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti")) for _ in range(4)) for _ in range(words))


@pytest.fixture
def rnd() -> random.Random:
    return random.Random(11)


def odd_rows() -> list[tuple]:
    """Made up for the tests: null ids and texts, empty, blank and one-word texts, and an exact repeated row."""
    return [(None, "a row without an id stays as it is", "en", None), (900, None, None, "s"), (901, "", "en", "s"),
            (902, " \n\t ", None, "s"), (903, "Word", "en", "s"), (904, "the same row twice over here", "en", "s"),
            (904, "the same row twice over here", "en", "s")]
