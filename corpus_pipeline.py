"""Prepares documents for language-model training: filters, removes repetition and secrets, and packs sequences.

`STAGES` names the steps in order. Each takes (spark, docs, sf_dir), where `docs`
is what the step before it kept and `sf_dir` the folder of the other tables, and
returns a DataFrame. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import read_tokenizer
from basketry.llm.graph import written
from basketry.llm.lines import remove_repeated_lines
from basketry.llm.minhash import near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.quality import score_quality, train_quality_model
from basketry.llm.queries import QUALITY_THRESHOLD, table
from basketry.llm.secrets import redact_secrets


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is below the threshold."""
    net = train_quality_model(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, net, "__quality").where(F.col("__quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines seen earlier; a document that had text and has none left goes, as all of it stands elsewhere."""
    clean = remove_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.trim("text") == "")
    size = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return clean.where(F.coalesce(~emptied, F.lit(True))).withColumns(size).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once; rows without an id stay."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a placeholder."""
    clean = redact_secrets(docs)
    size = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return clean.withColumns(size)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in training sequences of 4096 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("secret scan", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of `sf_dir`; each result is written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
