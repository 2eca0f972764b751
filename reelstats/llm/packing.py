"""Training sequences by concatenating documents and cutting every 2048 tokens.

The documents' tokens, each document closed by an end token, make one stream in
the order of the partitions. A first pass tokenizes every partition once, stores
the tokens and notes where each document starts within its partition. Running
sums over the partitions' totals turn that into places in the whole stream. A
second pass cuts the stored tokens at the fixed window borders; a document that
crosses borders gives a piece to each window it touches, so windows that span
two partitions are complete without moving any tokens.

Only the last sequence can be short; nothing else needs padding.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import fresh_folder

WINDOW = 2048
END_ID = 1
#: How the vocabulary splits text before merging. What one branch has taken it never gives back, which saves time.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"


class TextEncoder:
    """Byte-level BPE of whole texts, a call for each: rare words cost no more than common ones."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(
            "texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").tobytes()


@lru_cache(maxsize=2)
def load(ranks_path: str) -> TextEncoder:
    """One encoder a process, kept between tasks."""
    return TextEncoder(ranks_path)


def tokenize(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, end_id: int = END_ID) -> DataFrame:
    """One row per document: part, start within the part, id, and ids with the end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = load(ranks_path), TaskContext.get().partitionId(), 0
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch.column(1).to_pylist()]
            starts = []
            for x in ids:
                starts.append(at)
                at += len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), batch.column(0), pa.array(ids, pa.binary())],
                ["part", "start_in_part", "id", "ids"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"part int, start_in_part long, id {kind}, ids binary")


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents in the packed sequences.

    Returns id, start (the document's tokens before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place in
    that sequence). ``ranks_path`` is a vocabulary of token ranks that every
    worker can open; by default the 50k byte-level one in TOKENIZER_DIR. A null or
    empty text is one end token. Repeated rows are packed each; an empty table
    gives no pieces.
    """
    spark = docs.sparkSession
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = fresh_folder(spark, "tokens")
    tokenize(docs, ranks_path, id_col, text_col).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder).withColumn("doc_tokens", F.expr("octet_length(ids) div 4"))
    # One row per partition, whatever the number of documents.
    totals = tokens.groupBy("part").agg(F.max(F.expr("start_in_part + doc_tokens")).alias("total"))
    offsets = totals.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")
    )
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.expr("before + start_in_part"))
    cut = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {window}, (at + doc_tokens - 1) div {window})")))
    first = F.greatest(F.col("at"), F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        F.col("id").alias(id_col),
        (first - F.col("at")).alias("start"),
        (end - first).alias("length"),
        F.substr("ids", (4 * (first - F.col("at")) + 1).cast("int"), (4 * (end - first)).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (first - F.col("sequence_id") * window).alias("offset"),
    )


def packed_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Whole sequences from their pieces: sequence_id, n_tokens, ids, and the ids
    and starts of the documents in them. A group is never larger than a window."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids", id_col, "start")))
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.aggregate("p.length", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens"),
        F.unhex(F.array_join(F.transform("p.ids", F.hex), "")).alias("ids"),
        F.col(f"p.{id_col}").alias("doc_ids"),
        F.col("p.start").alias("starts"),
    )
