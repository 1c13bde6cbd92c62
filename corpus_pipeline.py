"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns; the last one returns token pieces and their place
in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cooccur.llm import exact_dedup, language, minhash_dedup, mixing, packing
from cooccur.operators.lineage import materialize
from cooccur.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return language.identified_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of near-duplicates, five-word shingles and a
    similarity of 0.8."""
    return minhash_dedup.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token IDs of all documents, packed into sequences of 1024."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table.  Every result is written before
    the next stage reads it, so a stage never computes an earlier one again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
