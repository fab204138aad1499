"""Ready-made jobs over a folder of tables: f(spark, folder) -> DataFrame.

Each reads the whole of ``documents`` (and ``labels`` where it learns) and returns one row per
document. The operators return texts, ids and spans; these jobs condense them to counts and
digests that two runs, or two systems, can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    line_rules,
    mixing,
    near_dedup,
    personal_data,
    quality,
    secrets_scan,
    token_counts,
    toxicity,
    trie_bpe,
)
from scorekeep.llm.labelled import fold
from scorekeep.llm.spans import count_of, written
from scorekeep.llm.tables import saved


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def unigram_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens in every text by the 32k piece vocabulary: ``doc_id``, ``n_tokens``."""
    vocabulary = token_counts.UnigramVocabulary.from_model(f"{_tokenizers(tokenizers)}/piece_bpe_32k.model")
    return token_counts.count_tokens(_documents(spark, folder), vocabulary)


def byte_bpe_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text, decode it again and return the number of tokens and both digests."""
    entries = byte_bpe.read_ranks(f"{_tokenizers(tokenizers)}/byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(_documents(spark, folder).select("doc_id", "text"), entries)
    # Saved in between, so that no executor holds the encoder and the decoder at the same time.
    encoded = saved(encoded.select("doc_id", "ids"), "token-ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded("ids", entries), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, among those of equal text."""
    groups = exact_dedup.duplicate_groups(exact_dedup.build_index(_documents(spark, folder)))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    return found.select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(written("base"), 256).alias("base_sha256"),
        written(F.concat("base", "other")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, by shingles of four words."""
    groups = near_dedup.near_duplicate_groups(_documents(spark, folder), width=4)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they stand."""
    found = secrets_scan.find_secrets(_documents(spark, folder))
    ordered = F.array_sort(F.concat("base", "random"), lambda a, b: a["start"] - b["start"])
    return found.select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in secrets_scan.KINDS),
        F.sha2(written("base"), 256).alias("base_sha256"),
        written(ordered).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    scored = toxicity.score_toxicity(_documents(spark, folder), _labels(spark, folder), folds=5, held_out=0)
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("sentences").alias("n_sentences"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    taken = (F.col("size") * F.col("times")).cast("long").alias("taken")
    return mixing.mix(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", taken)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    scored = quality.score_quality(_documents(spark, folder), _labels(spark, folder), folds=4, held_out=2)
    return scored.select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it survives the cleaning of its lines."""
    return line_rules.clean_lines(_documents(spark, folder)).drop("clean_text")


def merge_bpe_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text by a trie of its words, decode it again and return both digests."""
    vocabulary = trie_bpe.MergeVocabulary.from_file(f"{_tokenizers(tokenizers)}/byte_bpe_50k.json")
    encoded = trie_bpe.encode(_documents(spark, folder).select("doc_id", "text"), vocabulary)
    # Saved in between, so that no executor holds the encoder and the decoder at the same time.
    encoded = saved(encoded.select("doc_id", "ids"), "token-ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(trie_bpe.decoded("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every text, and how common their links are."""
    vocabulary = trie_bpe.MergeVocabulary.from_file(f"{_tokenizers(tokenizers)}/byte_bpe_50k.json", special=False)
    with open(f"{_tokenizers(tokenizers)}/piece_bpe_32k.model", "rb") as file:
        aligned = alignment.align(_documents(spark, folder), vocabulary, file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return alignment.score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
