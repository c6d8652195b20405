"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before it
kept, and the folder of tables, and returns documents with the same columns; the last returns token
pieces with their ids and places in training sequences. ``run`` writes each step's result as a table and
reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.language_id import UNKNOWN, identify_languages, train
from usagelens.llm.mixing import mixed_documents
from usagelens.llm.near_duplicates import without_near_duplicates
from usagelens.llm.packing import packed_documents
from usagelens.llm.repeated_passages import without_repeated_passages
from usagelens.llm.staging import staged
from usagelens.sources.tables import read_table


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` brought up to date if it is one of them."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; name the language of the others by their text.

    A label stays where the text fits none of the languages learned from all labels. Without any
    label nothing can be learned, and documents with letters stay as they are.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    fits = F.col("lang").isNull() | (F.col("score") > 0)
    return known.withColumn("lang", F.when(fits, F.col("lang_pred")).otherwise(F.col("lang"))) \
        .select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once."""
    return _measured(without_repeated_passages(docs, window=50), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating or shortening documents as it asks."""
    return _measured(mixed_documents(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(docs, tokenizer, length=2048, end_id=0, with_ids=True)


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = staged(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
