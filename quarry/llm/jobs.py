"""Ready-made corpus jobs: each takes a session and the folder of the tables and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment, best_fit, language, lines, mixing, neighbours, packing, passages, rules, simhash, tokens, toxicity,
)
from quarry.llm.common import held_out, staged
from quarry.plans.common import read


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    out = rules.judged(read(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the sources to target weights takes from each document."""
    return mixing.mix_plan(read(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, tables_dir, "documents")
    known = docs.where(~held_out(F.col("doc_id"))).select("text", F.col("lang").alias("label"))
    out = language.identified(docs, language.fit(known), keep=["doc_id"])
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs = read(spark, tables_dir, "documents")
    known = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    out = toxicity.scored(docs, toxicity.fit(docs, known), keep=["doc_id"])
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and in tokens of the 32k piece vocabulary."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return tokens.counted(docs, model, keep=["doc_id", "n_bytes"])


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the ids of each piece as a checksum."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    out = packing.packed(read(spark, tables_dir, "documents"), ranks)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    out = simhash.grouped(read(spark, tables_dir, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 100 = 0"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier line of the corpus."""
    return lines.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents have."""
    out = passages.without_passages(read(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def few_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible; the ids of each piece as a checksum."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = best_fit.cut(read(spark, tables_dir, "documents"), ranks)
    # Texts are encoded once; only these few columns travel to the tasks that pack.
    return best_fit.packed(staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.summarised(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                 os.path.join(folder, "piece_bpe_32k.model"))
    out = alignment.rated(staged(found, "alignments"))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
