"""Jobs that apply the corpus operators to a folder of tables.

Each takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document, vector or conversation with counts and checksums by which a
run can be compared with another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.sources.tables import read_table

from . import (
    embedding_dedup, exact_dedup, language, lexical_search, lm_scoring, minhash_dedup, mixing, packing, personal_data, sharding, spelling,
    word_tokens,
)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def curve_ordered_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in eight shards of equal row
    counts along the curve."""
    placed = sharding.hilbert_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors of the same label lie close to each vector, and the
    group they form."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens.
    ``tokenizer`` defaults to the 50k byte-level file in ``TOKENIZER_DIR``."""
    path = tokenizer or _tokenizer_file()
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of documents that have 85 percent of their five-word
    shingles in common."""
    return minhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("items", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    everything = F.sort_array(F.concat("items", F.coalesce("terms", F.array().cast(found.schema["items"].dataType))))
    return found.select(
        "doc_id", *map(number, personal_data.FORMS), F.sha2(written(F.col("items")), 256).alias("base_sha256"),
        written(everything).alias("spans"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and
    host, with a text model fitted on the labelled documents."""
    labelled = read_table(spark, tables_dir, "documents").select("text", F.col("lang").alias("language"))
    evidence = language.page_evidence(read_table(spark, tables_dir, "pages"))
    return language.identify(evidence, language.fit(labelled)).withColumnRenamed("id", "page_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of the corpus."""
    return lm_scoring.score_texts(read_table(spark, tables_dir, "documents"))


def documents_like_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best,
    to find test passages that leaked into the corpus."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=10)


def spelling_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every word of the documents.  One occurrence in 97
    loses a letter first, so there are misspellings whose origin is known."""
    return spelling.spelling_variants(spelling.corpus_words(read_table(spark, tables_dir, "documents"), misspelt=97))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token IDs and of the text that they give
    back.  ``tokenizer`` defaults as in :func:`packed_sequences`."""
    path = tokenizer or _tokenizer_file()
    decoded = word_tokens.decode_texts(word_tokens.encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
