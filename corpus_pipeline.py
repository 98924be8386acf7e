"""Prepare a corpus for training: from raw documents to packed sequences.

Documents without a recognisable language go, one of each group of near-duplicates
stays, secrets are masked, sources are mixed to their target weights, and what is left
is packed into sequences. Every stage is written as a Parquet table in the shared
folder and read again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import documents, fresh_folder
from crease.llm.language_id import UNKNOWN, train_language_model, with_language
from crease.llm.minhash import without_near_duplicates
from crease.llm.packing import VOCABULARY, pack_documents
from crease.llm.secret_scan import find_secrets, labelled_tokens, redact_secrets, train_ratio_table
from crease.llm.source_mixing import mixed_rows

#: Documents whose language is less certain than this are rejected.
MIN_CERTAINTY = 0.5


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with all columns but the text renamed, so that an operator's own columns cannot clash."""
    return docs.toDF(*[c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and label those that lack a language.

    The model learns from the documents that have a label. Null texts and texts
    without a letter are dropped. Repeated rows are judged alike and all stay; of equally
    likely languages the first by name counts. Other columns keep their values.
    """
    found = with_language(numbered(docs), train_language_model(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_CERTAINTY))
    names = dict(zip(docs.columns, numbered(docs).columns))
    lang = F.coalesce(F.col(f"`{names['lang']}`"), "lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col(f"`{names[c]}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    That is the one with the smallest ``doc_id``, null coming last; of rows that repeat both id
    and text one stays. Documents without words have no near-duplicates.
    """
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count the characters anew.

    Every document stays, with its other columns as they are; null texts become empty.
    """
    masked = redact_secrets(find_secrets(numbered(docs), train_ratio_table(labelled_tokens(docs)))).drop("secrets")
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.toDF(*docs.columns).withColumn("n_chars", size)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for: not at all, or up to three times.

    Null is a source of its own, and documents without words are never taken. Rows that
    repeat an id are drawn alike.
    """
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence.

    Returns the pieces with their token ids. A text that is null or empty is a single
    separator. Repeated rows are packed one by one.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs, folder = documents(spark, sf_dir), fresh_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
