"""From raw documents to packed training sequences, in stages.

Every stage takes the documents that its predecessor kept. Its result is written as Parquet and read
again, so a lost executor costs one stage's tasks and not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, lines, mixing, packing, simhash
from quarry.llm.common import held_out, staged
from quarry.plans.common import read


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike all languages that the labels name."""
    learned = docs.where(~held_out(F.col("doc_id"))).select("text", F.col("lang").alias("label"))
    found = language.identified(docs, language.fit(learned))
    return found.where(~F.col(found.columns[-1])).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; a document of which no word is left goes."""
    found = lines.without_repeats(docs)
    text = F.col("text")
    left = found.where((F.col(found.columns[-1]) == 0) | text.rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.deduplicated(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document can be left out or taken twice."""
    return mixing.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", fresh_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
