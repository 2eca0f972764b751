"""Ranked lexical search with the roles turned round: documents run through an
index of the items that are looked up.

The items are few and known, the documents many. So the inverted index is built over
the items' terms and broadcast, and every document's term counts are streamed through
it once. A term leads to the items that hold it, whose scores for this document grow.
Each task keeps a bounded heap of the best documents per item; the heaps
of all tasks are merged at the end.

A first pass counts terms and stores, for each document, only those that some item
holds; the statistics that weigh terms and documents come from all documents. Items
are taken in blocks of bounded size, so the index stays small however many there are.

Scores are whole numbers (a BM25 whose parts are rounded down), so ties are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import fresh_folder

#: Most bytes of item texts in one index, unless a single item has more.
INDEX_BYTES = 4 << 20
#: Most scores and matches held at once while documents run through an index.
_CELLS = 1 << 21
#: Letters, digits and all characters beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_TERM_BYTES).split() if text else []


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """(id, term counts) of all items in blocks of bounded size; one block is held at a time."""
    block, size = [], 0
    for item, texts in items.toLocalIterator():
        length = sum(map(len, texts))
        if block and size + length > INDEX_BYTES:
            yield block
            block, size = [], 0
        block.append((item, Counter(t for text in texts for t in terms(text))))
        size += length
    if block:
        yield block


def _counted(vocabulary: dict[bytes, int]):
    """Of each document: all its terms counted, and those in the vocabulary with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held = [], []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                lengths.append(len(found))
                counts = Counter(found)
                held.append([(vocabulary[t], n) for t, n in counts.items() if t in vocabulary])
            columns = [
                batch.column(0),
                pa.array(lengths, pa.int64()),
                pa.array([[t for t, _ in h] for h in held], pa.list_(pa.int32())),
                pa.array([[n for _, n in h] for h in held], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    return run


class ItemIndex:
    """Inverted index over items: for every term the items that hold it, and with what weight."""

    def __init__(self, items: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray) -> None:
        postings = sorted((vocabulary[t], i, n * int(weights[vocabulary[t]])) for i, own in enumerate(items) for t, n in own.items())
        self.size = len(items)
        term, self.items, self.weights = np.array(postings, "i8").reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))

    def scores(self, rows: np.ndarray, found: np.ndarray, parts: np.ndarray, documents: int) -> np.ndarray:
        """Score of every document (row) for every item, from the documents' terms and their parts."""
        sizes = self.starts[found + 1] - self.starts[found]
        each = np.repeat(np.arange(len(found)), sizes)
        at = np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.starts[found][each]
        scores = np.zeros(documents * self.size, "i8")
        np.add.at(scores, rows[each] * self.size + self.items[at], self.weights[at] * parts[each])
        return scores.reshape(documents, self.size)


def _best_of_task(index: ItemIndex, documents: int, all_terms: int, k: int):
    """Stream a task's documents through the index; give the k best of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, "i8")  # what a score must reach to matter
        step = max(1, _CELLS // (index.size + len(index.items)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, lengths = part.column(0).to_pylist(), part.column(1).to_pylist()
                held = np.diff(part.column(2).offsets.to_numpy())
                rows = np.repeat(np.arange(part.num_rows), held)
                found, counts = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                # In Python's integers: the product can exceed 64 bits.
                slow = np.array([25 + 75 * n * documents // all_terms for n in lengths], "i8")
                parts = 1_000_000_000 * counts // (1000 * counts + 8 * slow[rows])
                scores = index.scores(rows, found, parts, part.num_rows)
                for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    heap, entry = heaps[item], (int(scores[doc, item]), -ids[doc])
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        best = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        columns = [pa.array([b[i] for b in best], t) for i, t in enumerate([pa.int32(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "id", "score"])

    return run


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Each item's ``k`` best documents: item, rank from 1, document, score.

    Every document counts in the statistics, those without an id too, but only ids (longs)
    can be ranked. Only scores above 0 count, ties go to the smaller id; a document given
    twice is ranked twice. Items that share an id are one item with all their different texts.
    Items without terms, or that no document shares a term with, have no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    asked = items.select(items[item_col].alias("item"), items[item_text_col].cast("binary").alias("text"))
    grouped = asked.filter("text is not null").groupBy("item").agg(F.collect_set("text").alias("texts"))
    columns = [F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"]
    results = []
    for block in _item_blocks(grouped):
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in block for t in own}))}
        if not vocabulary:
            continue
        folder = fresh_folder(spark, "term-counts")
        counted = texts.mapInArrow(_counted(vocabulary), "id long, length long, terms array<int>, counts array<long>")
        counted.write.parquet(folder)
        counted = spark.read.parquet(folder)
        documents, all_terms = counted.filter("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        if not documents:
            continue
        holding = np.zeros(len(vocabulary))
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], "i8")
        index = ItemIndex([own for _, own in block], vocabulary, weights)
        best = counted.filter("id is not null and size(terms) > 0").mapInArrow(
            _best_of_task(index, documents, all_terms, k), "item int, id long, score long"
        )
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"number int, item {asked.schema['item'].dataType.simpleString()}")
        best_first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
        results.append(ranked.withColumnRenamed("item", "number").join(F.broadcast(names), "number").select(*columns))
    if not results:
        kind = asked.schema["item"].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    return reduce(DataFrame.unionByName, results)
