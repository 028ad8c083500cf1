"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, conversations, embeddings, manifest, mixing, pages, personal_data, quality, sharding, similar_texts, substrings, token_counts, toxicity,
)
from ledgerlens.llm.pretokens import rank_file

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface statistics and the likelihood-ratio verdict of every document; texts labelled good are the trusted part."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    judged = quality.judge_quality(_table(spark, data_dir, "documents"), quality.pick_trusted(good))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or its own earlier part, holds."""
    cleaned = substrings.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "n_removed_sentences")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under a reproducible shuffle with equal row counts."""
    dealt = sharding.shard_rows(_table(spark, data_dir, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    drawn = mixing.draw_documents(_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"), rank_file(None))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nearly all their word shingles."""
    groups = similar_texts.group_similar(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document under a unigram model."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.rank_scores(rank_file(None)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_equal_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return embeddings.link_embeddings(_table(spark, data_dir, "embeddings"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_table(spark, data_dir, "pages"))


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, and what they say of a copy in which a fifth of the texts lost their capitals."""
    docs = _table(spark, data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", manifest.row_digest(*fields).alias("leaf"),
        F.when(changed, manifest.row_digest(*fields[:-1], lower)).alias("changed_leaf"))
    proven = manifest.prove_rows(leaves, "source", "doc_id", "leaf").withColumn(
        "folded_root", manifest.folded_root(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings shared by conversations, after every conversation took its first turns from that whose id ends the last five."""
    paths = conversations.conversation_paths(_table(spark, data_dir, "conversations"))
    conv_id = F.col("conv_id")
    taken = (F.crc32(conv_id.cast("string")) % 9).cast("int")
    return conversations.prefix_trie(conversations.graft(paths, conv_id - conv_id % 5, taken))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document: counts of the four certain kinds, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = ("email", "ip", "card", "phone")
    base = personal_data.only_kinds(F.col("spans"), *certain)
    return found.select(
        "doc_id",
        *[personal_data.count_spans(F.col("spans"), name).alias(f"n_{name}") for name in certain],
        F.sha2(personal_data.written_spans(base), 256).alias("base_sha256"), personal_data.written_spans(F.col("spans")).alias("spans"))
