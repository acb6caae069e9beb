"""Corpus jobs of the form (spark, data_dir) -> DataFrame over the documents, labels and embeddings tables."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import decode_ids, encode_texts, ids_text, read_tokenizer
from basketry.llm.divergence import source_divergence
from basketry.llm.language import identify_languages, learn_languages
from basketry.llm.lines import remove_repeated_lines
from basketry.llm.minhash import near_duplicates
from basketry.llm.neighbours import near_vectors
from basketry.llm.packing import pack_documents
from basketry.llm.pii import replace_personal_data
from basketry.llm.quality import score_quality, train_quality_model
from basketry.llm.secrets import find_secrets
from basketry.llm.topk import top_k
from basketry.llm.warc import page_of, read_archives, write_archives
from basketry.session import work_dir

#: A document counts as good from this quality score on.
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_fold(folds: int) -> Column:
    """The part of `folds` that a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a network trained on four fifths of the labels.

    Rows whose id falls in part 0 of 5 are held out of training.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    net = train_quality_model(docs, labels.where(id_fold(5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), net, "score")
    return scored.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    config = read_tokenizer()
    encoded = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), config).select("doc_id", "ids")
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(ids_text().cast("binary"), 256).alias("ids_sha256"))
    return decode_ids(digests, config).select("doc_id", "n_tokens", "ids_sha256",
                                              F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), read_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, Jaccard similarity of 0.85 or more."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring other vectors for every twentieth vector."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the documents with a known one.

    Rows whose id falls in part 2 of 4 are held out of training.
    """
    docs = table(spark, data_dir, "documents")
    names, model = learn_languages(docs.where(id_fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), names, model)
    return found.select("doc_id", (id_fold(4) == 2).alias("held_out"), "lang_pred", "score", "lang_shares")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has, exactly or nearly."""
    return remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string of the documents, with its probability of being a real one."""
    return find_secrets(table(spark, data_dir, "documents")).drop("text_hash")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, drawn with the key in `basketry.surrogate.key`.

    Without that setting the key is drawn for this run alone, so surrogates differ from run to run and nobody can work them out.
    """
    key = spark.conf.get("basketry.surrogate.key", token_hex(32)).encode()
    return replace_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), key)


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use departs from its language and from the language's other sources."""
    return source_divergence(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the WARC archives hold it: all pages are written to fresh archives, and these are read back."""
    records = read_archives(write_archives(table(spark, data_dir, "pages"), work_dir(spark, "warc")))
    return records.where("record_type in ('response', 'revisit')").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))
