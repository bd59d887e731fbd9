"""Prepares the documents table for training: language, quality, duplicates, packing.

Each stage takes the documents that the one before kept, as stored in between,
and returns them with their columns; the last one places them in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import new_run_dir
from tracklake.llm.duplicates import keep_one_of_each
from tracklake.llm.language import is_held_out, keep_identified, learn_languages
from tracklake.llm.packing import pack_documents
from tracklake.llm.repetition import keep_good_texts
from tracklake.llm.subwords import read_tokenizer, tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_identified(docs, learn_languages(docs.where(F.coalesce(~is_held_out(), F.lit(True))), with_limits=True))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents long enough, without many symbols or repetitions."""
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored in the lake."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
