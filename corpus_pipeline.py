"""Prepare a text corpus for training: drop toxic documents, drop exact copies,
keep one of each group of near-duplicates, and pack the rest into sequences.

Each stage works on all that the one before it kept and is written as Parquet
below the shared checkpoint folder before the next one starts, so a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import exact_dedup, jobs, packing, simhash, toxicity
from reelstats.llm.texts import prepare_text_session
from reelstats.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels, doesn't take for toxic."""
    return toxicity.keep_clean(docs, jobs.toxicity_model(prepare_text_session(spark), sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    prepare_text_session(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare_text_session(spark)
    return simhash.keep_representatives(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with the ids of the documents they hold."""
    prepare_text_session(spark)
    return packing.packed_sequences(packing.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = prepare_text_session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
