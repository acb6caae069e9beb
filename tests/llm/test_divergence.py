"""Source divergence against the same figures in SQL."""

from __future__ import annotations

import duckdb
import pytest

from basketry.llm import divergence
from basketry.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.llm.conftest import DOCS, odd_rows

COLUMNS = "lang, source, part, item, value, rank"


def by_sql(docs) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return sorted(con.execute(f"SELECT {COLUMNS} FROM ({SOURCE_DIVERGENCE_SQL})").fetchall())


def found(docs, **options) -> list[tuple]:
    return sorted(tuple(r) for r in source_divergence(docs, **options).select(*COLUMNS.split(", ")).collect())


@pytest.mark.parametrize("block", [3, divergence.BLOCK_POSTINGS])
def test_equals_sql(spark, rnd, monkeypatch, block):
    """Made-up texts of common and rare terms in hot and small sources, with odd rows; also with a spill at every few terms."""
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    words = ["the", "The", "THE", "straße", "ÉTÉ", "été", "x1y", "don't", "日本語", "end."]
    rows = [(i, " ".join(rnd.choice(words[:2 + i % 9]) for _ in range(i % 40)), rnd.choice(["en", "de", None]),
             "hot" if i % 3 else f"s{i % 5}") for i in range(150)]
    rows += odd_rows() + [(1000, "lonely words", "xx", "a"), (1001, None, "xx", "b"), (1002, "one source", "yy", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    assert found(docs) == by_sql(docs)


def test_hand_case(spark):
    """One term, twice in source a and never in b: shares 1 + 10^9 * 4/4 and 1 + 10^9 * 2/2 do not differ."""
    docs = spark.createDataFrame([(1, "a a", "en", "a"), (2, "", "en", "b")], DOCS)
    assert found(docs, least_docs=1) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_empty_table(spark):
    assert found(spark.createDataFrame([], DOCS)) == []


def test_data_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found(docs) == by_sql(docs)
