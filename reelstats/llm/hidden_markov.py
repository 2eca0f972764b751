"""Hidden Markov language model over whole documents.

Words fall into a fixed number of classes by their endings. A hidden state emits
a class, the class a word by the word's share in it, so the model's size does not
depend on the vocabulary and the word shares come from exact corpus counts.

Documents are stored in blocks, each with a list of its distinct words. Word
counts and their way back to the documents need a row per block and distinct
word, never one per token, and these rows are shuffled by word once. A block takes as
many steps as its longest text has words, so long texts share blocks. Baum-Welch runs over all blocks, from states that differ
by chance: every task adds up the expected counts of its training documents, which
Spark sums over all tasks. Blocks are dealt to a few parts, and after a first pass
the model is renewed after each part from the latest counts of all of them, which
settles in far fewer passes than one renewal a pass. Training ends when the
likelihood of the training documents settles.

A document's score is the exact likelihood of all its words and its end, by the
forward recursion scaled at every step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import fresh_folder

STATES = 8
CLASSES = 1 << 14
BLOCK_CHARS = 8 << 20
#: Texts longer than this share of a block wait for a block with others of their kind.
LONG_SHARE = 1 / 512
#: The model is renewed so many times in each pass over the training texts.
PARTS = 6
#: Training ends with the pass that raises the log-likelihood by less than this share.
SETTLED = 1e-5
_ENDING = 5
#: Weight of the corpus-wide class shares in each state's own.
_PRIOR = 200.0
_END = b""


@dataclass
class Model:
    first: np.ndarray  # of each state: share of documents that start in it
    moves: np.ndarray  # from state to state
    classes: np.ndarray  # of each class, by state


def word_class(word: bytes) -> int:
    """Class 0 is the end of a text; all others go by the word's last five bytes."""
    return 1 + zlib.crc32(word[-_ENDING:]) % (CLASSES - 1) if word else 0


def _packed(places: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes first, then all second ones: small numbers then compress well."""
    return places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(places: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def text_blocks(docs: DataFrame) -> DataFrame:
    """Store (id, train, text) in blocks of documents with their distinct words.

    ``tokens`` are places in ``words``, as :func:`_packed` keeps them; each text is followed by the empty word that
    marks its end. ``counts`` are the words' numbers in the block's training texts.
    Full blocks leave their long texts to a later one, until these would fill half of it.
    """

    def chars(rows: list[tuple]) -> int:
        return sum(len(text or "") for _, _, text in rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, task = [], 0, TaskContext.get().partitionId()
        number = task << 32

        def block(held: list[tuple]) -> pa.RecordBatch:
            places: dict[bytes, int] = {_END: 0}
            tokens, lengths = [], []
            for _, _, text in held:
                words = (text or "").encode("utf-8", "replace").lower().split()
                words.append(_END)
                tokens.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int32, len(words)))
                lengths.append(len(words))
            flat = np.concatenate(tokens)
            learnt = np.repeat(np.array([t for _, t, _ in held], bool), lengths)
            counts = np.bincount(flat[learnt], minlength=len(places)).astype(np.int32)
            classes = np.fromiter(map(word_class, places), np.int32, len(places))
            row = {
                "block": pa.array([number]),
                "part": pa.array([(task + number) % PARTS], pa.int32()),
                "ids": pa.array([[i for i, _, _ in held]], pa.list_(id_type)),
                "train": pa.array([[t for _, t, _ in held]], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "tokens": pa.array([_packed(flat)], pa.binary()),
                "words": pa.array([list(places)], pa.list_(pa.binary())),
                "counts": pa.array([counts], pa.list_(pa.int32())),
                "classes": pa.array([classes], pa.list_(pa.int32())),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            id_type = batch.column(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[2] or "")
                if size >= BLOCK_CHARS:
                    is_long = [len(text or "") > BLOCK_CHARS * LONG_SHARE for _, _, text in held]
                    usual = [row for row, long in zip(held, is_long) if not long]
                    held = [row for row, long in zip(held, is_long) if long]
                    full = [usual]
                    if chars(held) > BLOCK_CHARS / 2:
                        full, held = [usual, held], []
                    for rows in filter(None, full):
                        yield block(rows)
                        number += 1
                    size = chars(held)
        if held:
            yield block(held)

    kind = docs.schema["id"].dataType.simpleString()
    columns = "tokens binary, words array<binary>, counts array<int>, classes array<int>"
    return docs.mapInArrow(run, f"block long, part int, ids array<{kind}>, train array<boolean>, lengths array<int>, {columns}")


class _Lattice:
    """Texts side by side, longest first: step t holds the t-th word of each text that has one.

    Words are kept step by step, so that each step's rows lie together.
    """

    def __init__(self, classes: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(-lengths, kind="stable")
        self.active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), "right")
        self.bounds = np.concatenate([[0], np.cumsum(self.active)]).tolist()
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        step = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.places = np.array(self.bounds)[step] + np.repeat(rank, lengths)  # of each word, in the order given
        self.starts = np.cumsum(lengths) - lengths
        self.classes = np.empty_like(classes)
        self.classes[self.places] = classes

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log-likelihood of each text; every word's states and scale."""
        states, scales = self._forward(model)
        return np.add.reduceat(np.log(scales[:, 0], dtype=np.float64)[self.places], self.starts), states, scales

    def _forward(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        seen = model.classes.take(self.classes, 0)
        states, scales = np.empty_like(seen), np.empty((len(seen), 1), seen.dtype)
        ones, moves, last = np.ones((seen.shape[1], 1), seen.dtype), model.moves.astype(seen.dtype), None
        for start, end in zip(self.bounds, self.bounds[1:]):
            state, scale = states[start:end], scales[start:end]
            if last is None:
                state[:] = model.first
            else:
                np.dot(last[: end - start], moves, out=state)
            state *= seen[start:end]
            np.dot(state, ones, out=scale)
            state /= scale
            last = state
        return states, scales

    def expected(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected counts (first states, moves, classes) and the log-likelihood."""
        states, scales = self._forward(model)
        ahead = model.classes.take(self.classes, 0)
        ahead /= scales
        after, back = np.ones_like(states), np.ascontiguousarray(model.moves.T, states.dtype)
        for t in range(len(self.active) - 1, 0, -1):
            before, start, end = self.bounds[t - 1 : t + 2]
            reached = ahead[start:end]
            reached *= after[start:end]
            np.dot(reached, back, out=after[before : before + end - start])
        later = self.bounds[1]
        previous = np.arange(later, len(states)) - np.repeat(self.active[:-1], self.active[1:])
        moves = states[previous].T @ ahead[later:]
        states *= after
        classes = np.stack([np.bincount(self.classes, weights, CLASSES) for weights in states.T], 1)
        return states[:later].sum(0), moves * model.moves, classes, float(np.log(scales).sum(dtype=np.float64))


def _training_texts(block: dict[str, pa.Scalar]) -> _Lattice | None:
    lengths, train, classes = (block[n].values.to_numpy(zero_copy_only=False) for n in ("lengths", "train", "classes"))
    if not train.any():
        return None
    tokens = _unpacked(block["tokens"].as_py())
    return _Lattice(classes[tokens[np.repeat(train, lengths)]], lengths[train])


def _normalised(first: np.ndarray, moves: np.ndarray, classes: np.ndarray, shares: np.ndarray) -> Model:
    """Probabilities from expected counts; no class and no move is impossible."""
    classes = classes + _PRIOR * shares[:, None]
    moves, first = moves + 0.1, first + 0.1
    kind = np.float32
    return Model((first / first.sum()).astype(kind), (moves / moves.sum(1, keepdims=True)).astype(kind), (classes / classes.sum(0)).astype(kind))


def _starting_model(shares: np.ndarray, states: int) -> Model:
    """States that differ by chance and rarely change."""
    noise = np.random.default_rng(1).gamma(2.0, 0.5, (CLASSES, states))
    model = _normalised(np.ones(states), np.ones((states, states)) + 50 * states * np.eye(states), 0 * noise, shares)
    tilted = shares[:, None] * noise
    model.classes = (tilted / tilted.sum(0)).astype(np.float32)
    return model


def _expected_counts(blocks: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of the blocks' training texts, a column for each state.

    Rows: first states, moves from each state, classes, then the log-likelihood.
    """
    states = len(model.first)
    names = [f"s{i}" for i in range(states)]
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + CLASSES + 1, states))
        for batch in batches:
            for i in range(batch.num_rows):
                if texts := _training_texts({name: batch.column(name)[i] for name in batch.schema.names}):
                    first, moves, classes, likelihood = texts.expected(shared.value)
                    total[:-1] += np.concatenate([first[None], moves, classes])
                    total[-1, 0] += likelihood
        rows = np.nonzero(total.any(1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *[pa.array(total[rows, i]) for i in range(states)]], ["row", *names])

    parts = blocks.select("lengths", "train", "tokens", "classes").mapInArrow(run, ", ".join(["row int", *[f"{n} double" for n in names]]))
    total = np.zeros((1 + states + CLASSES + 1, states))
    for r in parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():  # as many rows as the model has
        total[r["row"]] = r[1:]
    shared.destroy()
    return total


def _trained(blocks: DataFrame, shares: np.ndarray, states: int) -> Model:
    """Baum-Welch over all training texts until their likelihood settles.

    The first pass counts every part by the starting model, so the order of the
    texts gives none of them a lead. From then on the model is renewed after each
    part. The counts of the other parts are then half a pass old on average, so the
    part's own change is taken to go on in half of them. Should a pass ever lower
    the likelihood by that, training goes on without it.
    """
    parts = [r[0] for r in blocks.select("part").distinct().orderBy("part").collect()]  # PARTS at most

    def renewed(counts: np.ndarray) -> Model:
        return _normalised(counts[0], counts[1 : 1 + states], counts[1 + states : -1], shares)

    model, last, ahead = _starting_model(shares, states), -np.inf, (len(parts) - 1) / 2
    counted: dict[int, np.ndarray] = {}
    while parts:
        for part in parts:
            now = _expected_counts(blocks.filter(F.col("part") == part), model)
            before, counted[part] = counted.get(part), now
            if before is not None:
                total = sum(counted.values())
                model = renewed(np.maximum(total + ahead * (now - before), total / 5))
        total = sum(counted.values())
        if last == -np.inf:
            model = renewed(total)
        likelihood = total[-1, 0]
        if not np.isfinite(likelihood):
            raise ArithmeticError("the likelihood of the training texts is not a finite number")
        if likelihood < last and ahead:
            ahead = 0
        elif likelihood - last <= SETTLED * abs(likelihood):
            break
        last = likelihood
    return model


def score_texts(
    docs: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = STATES,
) -> DataFrame:
    """Fit on the rows where ``train`` holds and score every row.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one word shares) and score (by the model).
    Words are what stands between white space, A-Z in lower case. A null text has
    its end only. A word that training never saw counts as one more word of its class.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "text-blocks")
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(train, F.lit(False)).alias("train"), docs[text_col].alias("text"))
    # A row group for each block, so that reading one part skips the others.
    text_blocks(rows).write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(folder)
    blocks = spark.read.parquet(folder)

    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("own"), F.col("w.classes").alias("class")
    )
    # A word stands once in a block, so its last block tells one of its rows from the others.
    alike = Window.partitionBy("word")
    counted = listed.select(
        "block", "place", "own", "class", F.sum("own").over(alike).alias("count"), F.max("block").over(alike).alias("last")
    ).select("block", "place", "class", "count", F.expr("count <> own").alias("elsewhere"), F.expr("count > 0 and block = last").alias("once"))
    counts_folder = fresh_folder(spark, "word-counts")
    counted.filter("elsewhere or once").write.option("compression", "zstd").parquet(counts_folder)
    counted = spark.read.parquet(counts_folder)
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counted.filter("once").groupBy("class").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
        in_class[r["class"]], kinds[r["class"]] = r["n"], r["kinds"]
    total, vocabulary = int(in_class.sum()), int(kinds.sum())

    shares = (in_class + 1) / (total + CLASSES)
    model = _trained(blocks, shares, states)

    # Blocks know their own counts; only words that others use too are sent back.
    elsewhere = (
        counted.filter("elsewhere")
        .groupBy("block")
        .agg(F.collect_list("place").alias("places"), F.collect_list("count").alias("totals"))
    )
    shared = spark.sparkContext.broadcast((model, in_class + kinds + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_sizes = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name: batch.column(name)[i]
                array = lambda name: get(name).values.to_numpy() if get(name).is_valid else np.zeros(0, np.int64)
                lengths, classes = array("lengths"), array("classes")
                tokens = _unpacked(get("tokens").as_py())
                counts = array("counts").astype(np.float64)
                counts[array("places")] = array("totals")
                starts = np.cumsum(lengths) - lengths
                by_text = lambda values: np.add.reduceat(values[tokens], starts)
                states, _, _ = _Lattice(classes[tokens], lengths).forward(model)
                in_its_class = np.log10((counts + 1) / class_sizes[classes])
                yield pa.RecordBatch.from_arrays(
                    [
                        get("ids").values,
                        pa.array(lengths.astype(np.int64)),
                        pa.array(by_text((counts > 0).astype(np.int64))),
                        pa.array(np.full(len(lengths), total)),
                        pa.array(by_text(np.log10((counts + 1) / (total + vocabulary + 1)))),
                        pa.array(states / np.log(10) + by_text(in_its_class)),
                    ],
                    [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    known = blocks.select("block", "ids", "lengths", "tokens", "counts", "classes").join(elsewhere, "block", "left").drop("block")
    kind = rows.schema["id"].dataType.simpleString()
    return known.mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
