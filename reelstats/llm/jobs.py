"""Corpus jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder, and applies one operator to a
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    exact_dedup,
    hidden_markov,
    packing,
    retrieval,
    reversed_search,
    sharding,
    simhash,
    simplex_clusters,
    token_files,
    toxicity,
    trie_bpe,
    url_filter,
    wrappers,
)
from reelstats.llm.texts import prepare_text_session

SHARDS = 40

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_text_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most."""
    docs = _table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long") + 16
    crc = F.coalesce(F.crc32(docs["text"]), F.lit(0).cast("long"))
    placed = sharding.assign_shards(docs, "doc_id", {"size": size, "text_crc32": crc}, SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return exact_dedup.mark_duplicates(_table(spark, tables_dir, "documents"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return trie_bpe.encoded_digests(_table(spark, tables_dir, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows with the highest inner product for every twentieth vector.

    Components are turned into whole numbers, so that equal scores are equal.
    """
    def floor(x: Column) -> Column:  # from 2**53 on, doubles are whole, and F.floor ends at the range of a long
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    whole = F.transform("embedding", lambda x: floor(x.cast("double") * 64))
    rows = _table(spark, tables_dir, "embeddings").filter(retrieval.usable("embedding"))
    vectors = rows.select("vec_id", whole.alias("embedding"))
    return retrieval.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Classifier:
    """A classifier fitted on four fifths of the labels; the other fifth is for evaluation."""
    labels = _table(spark, tables_dir, "labels").filter(~_held_out("doc_id", 5, 0))
    return toxicity.train(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and whether its label was kept from training."""
    scores = toxicity.score_texts(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scores.select(
        "doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.page_texts(_table(spark, tables_dir, "pages"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model that six sevenths of them train."""
    held_out = _held_out("doc_id", 7, 2)
    scores = hidden_markov.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return reversed_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all vectors after three rounds, with each vector's distance to its centroid."""
    return simplex_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and read back where each document lies."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_files.write_token_files(_table(spark, tables_dir, "documents"), vocabulary)
    found = token_files.read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one fold, by the CRC-32 of its decimal digits."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold
