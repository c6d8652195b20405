"""The operators of this package over a folder of tables, with their production parameters.

Each function takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``embeddings`` and ``conversations``, and returns its whole result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_pairs import decoded, encoded
from .clustering import centroid_clusters
from .filter_audit import filter_audit
from .html_text import main_texts
from .language_id import identify_languages, train
from .mixing import mixed_sizes
from .near_duplicates import near_duplicates
from .nearest_neighbours import nearest
from .packing import packed_documents
from .quality_rules import quality
from .repeated_passages import without_repeated_passages
from .text import WORD_PATTERN
from .token_counts import token_counts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of 4,096 tokens."""
    return token_counts(read_table(spark, sf_dir, "documents"),
                        _tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into training sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, sf_dir, "documents"),
                            _tokenizer("byte_bpe_50k.json"), length=2048, end_id=0)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by four fifths or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept
    words joined by single spaces.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    return without_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A third of the documents, picked by a checksum of their ids, is held out: ``held_out`` marks
    those on which the accuracy of ``lang_pred`` can be measured.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixed_sizes(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality(read_table(spark, sf_dir, "documents"), lang_col="lang")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth embedding, by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = encoded(read_table(spark, sf_dir, "documents"), ranks)
    return decoded(tokens.withColumn("ids_sha256", F.sha2("ids", 256)), ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components, after ten rounds."""
    return centroid_clusters(read_table(spark, sf_dir, "embeddings"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order, per language of the documents."""
    return filter_audit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
