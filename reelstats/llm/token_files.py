"""Binary files of token ids in patched frame-of-reference blocks.

Documents are tokenized in ascending id order, each closed by an end token, and
their ids make one stream that is cut into blocks. A block stores its smallest id
once and every id as the distance from it, packed at the width that fits nine
tenths of them; the few larger distances go to an exception list. A file ends with the
places of its blocks and the lengths of its documents, so any stretch of tokens can
be read without unpacking what lies before it.

File layout, all numbers little-endian::

    block ...        header (see _HEADER), packed distances, exceptions: places (2 bytes each), distances (4 bytes each)
    documents        Arrow stream: id, n_tokens
    block starts     8 bytes each, and the end of the last block
    trailer          see _TRAILER

Tasks write their own files below a shared folder and report them; a Parquet index
lists the files of the tasks that succeeded. A task that runs again writes
new files, and what a failed one left is in no index.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.session import fresh_folder

BLOCK = 2048
END_ID = 1
#: A file is closed once it holds this many tokens or documents.
FILE_TOKENS, FILE_DOCUMENTS = 1 << 26, 1 << 20
#: Share of a block's ids that the packed width must fit.
_PACKED = 0.9
_READ_TOKENS = 1 << 20
_HEADER = np.dtype([("least", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
_TRAILER = np.dtype([("documents_at", "<u8"), ("starts_at", "<u8"), ("mark", "S4")])
_MARK = b"PFR1"
_KEPT_WORDS = 500_000
#: Behind a letter, these make a piece of their own.
_MARKS = '.,;:!?)"#*$%&'
#: Python splits texts at these, the tokenizer doesn't take them for white space.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,535 ids."""
    least = ids.min()
    above = (ids - least).astype("<u4")
    fitting = int(np.partition(above, (at := int(_PACKED * (len(ids) - 1))))[at])
    width = fitting.bit_length()
    places = np.nonzero(above.astype("u8") >> width)[0]
    bits = np.unpackbits(above.view("u1").reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    header = np.array([(least, len(ids), len(places), width)], _HEADER)
    packed = np.packbits(bits, bitorder="little")
    return header.tobytes() + packed.tobytes() + places.astype("<u2").tobytes() + above[places].tobytes()


def unpack_block(block: bytes | memoryview) -> np.ndarray:
    """The ids of one block."""
    least, count, exceptions, width = np.frombuffer(block, _HEADER, 1)[0].tolist()
    at = _HEADER.itemsize + (count * width + 7) // 8
    packed = np.frombuffer(block, "u1", at - _HEADER.itemsize, _HEADER.itemsize)
    bits = np.zeros((count, 32), "u1")
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    above = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(block, "<u2", exceptions, at)
    above[places] = np.frombuffer(block, "<u4", exceptions, at + 2 * exceptions)
    return above + np.uint32(least)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFileWriter:
    """Writes documents' ids to one file, a block at a time."""

    def __init__(self, path: str, id_type: pa.DataType) -> None:
        self.path, self.id_type = path, id_type
        system, name = _place(path)
        self.out = system.open_output_stream(name)
        self.pending = bytearray()
        self.starts = [0]
        self.doc_ids: list = []
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> None:
        """Append a document's ids (little-endian unsigned 32-bit integers)."""
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.tokens += len(ids) // 4
        self.pending += ids
        if len(self.pending) >= 64 * BLOCK:
            self._flush(len(self.pending) // (4 * BLOCK) * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(bytes(self.pending[: 4 * count]), "<u4")
        for at in range(0, count, BLOCK):
            block = pack_block(ids[at : at + BLOCK])
            self.out.write(block)
            self.starts.append(self.starts[-1] + len(block))
        del self.pending[: 4 * count]

    def close(self) -> None:
        self._flush(len(self.pending) // 4)
        documents = pa.table({"id": pa.array(self.doc_ids, self.id_type), "n_tokens": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        listed = sink.getvalue()
        self.out.write(listed)
        self.out.write(np.array(self.starts, "<u8").tobytes())
        end = self.starts[-1]
        self.out.write(np.array([(end, end + listed.size, _MARK)], _TRAILER).tobytes())
        self.out.close()


class TokenFileReader:
    """Reads any stretch of a file's tokens through the places of its blocks."""

    def __init__(self, path: str) -> None:
        system, name = _place(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        documents_at, starts_at, mark = np.frombuffer(self._bytes(size - _TRAILER.itemsize, size), _TRAILER)[0].tolist()
        if mark != _MARK:
            raise ValueError(f"{path} is not a complete token file")
        self.starts = np.frombuffer(self._bytes(starts_at, size - _TRAILER.itemsize), "<u8").astype("i8")
        self.documents = pa.ipc.open_stream(self._bytes(documents_at, starts_at)).read_all()

    def _bytes(self, start: int, end: int) -> bytes:
        return self.file.read_at(int(end - start), int(start))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end`` in the file."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-end // BLOCK)
        base = self.starts[first]
        data = memoryview(self._bytes(base, self.starts[last]))
        blocks = [unpack_block(data[self.starts[b] - base : self.starts[b + 1] - base]) for b in range(first, last)]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK]

    def close(self) -> None:
        self.file.close()


class _Words(dict):
    """Ids of the words seen so far, as bytes; unknown ones are encoded on demand.

    A word of Latin letters, with or without marks behind it, needs none of the tokenizer's
    normalizing and splitting: it goes straight to the merges, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        beyond_ascii = [c for c in map(chr, range(128, 256)) if c.isalpha()]
        # How the vocabulary writes these letters' bytes.
        self.written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in beyond_ascii}

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and max(letters) <= "\xff":
            merged = self.merge(letters.lower().translate(self.written))
            ids = array("I", [t.id for t in merged]).tobytes()
            if letters != word:
                ids += self[word[len(letters) :]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 64:
            if len(self) > _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with a vocabulary that drops white space, each distinct word once."""

    def __init__(self, vocabulary: str) -> None:
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.words = _Words(tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        units = [text] if _NOT_SPACE.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, units))


@lru_cache(maxsize=2)
def load(vocabulary: str) -> TextEncoder:
    """One encoder a process, kept between tasks."""
    return TextEncoder(vocabulary)


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID,
) -> str:
    """Write the ids of all documents in ascending id order; returns the folder.

    ``vocabulary`` is a word-level tokenizer file and ``folder`` a new folder, both within
    reach of every worker; by default the folder lies in the shared checkpoint folder.
    A null or empty text is its end token alone. Rows without an id come
    first. Rows that share an id are all written, in the order of their texts' hashes, and
    may be spread over several files. An empty table gives an index without files.
    """
    spark = docs.sparkSession
    folder = (folder or fresh_folder(spark, "token-files")).rstrip("/")
    rows = docs.select(
        docs[id_col].alias("id"), docs[text_col].alias("text"),
        F.xxhash64(docs[text_col]).alias("hash"), F.monotonically_increasing_id().alias("row"),
    )
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, writer = load(vocabulary), TaskContext.get().partitionId(), 0, None
        end = array("I", [end_id]).tobytes()

        def closed() -> pa.RecordBatch:
            writer.close()
            columns = [[writer.path], [part], [number], [len(writer.doc_ids)], [writer.tokens]]
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            first = pa.array(writer.doc_ids[:1], writer.id_type)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([*arrays, first], ["file", "part", "number", "documents", "tokens", "first_id"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    name = f"{folder}/part-{part:05d}-{number:03d}-{uuid.uuid4().hex[:12]}.tokens"
                    writer = TokenFileWriter(name, batch.column(0).type)
                writer.add(doc_id, encoder.encode(text or "") + end)
                if writer.tokens >= FILE_TOKENS or len(writer.doc_ids) >= FILE_DOCUMENTS:
                    yield closed()
                    number, writer = number + 1, None
        if writer is not None:
            yield closed()

    _place(folder)[0].create_dir(_place(folder)[1], recursive=True)
    # Hash and row number split the rows of an id that very many share.
    placed = rows.repartitionByRange("id", "hash", "row").sortWithinPartitions("id", "hash", "row")
    index = f"file string, part int, number int, documents long, tokens long, first_id {kind}"
    placed.select("id", "text").mapInArrow(run, index).write.parquet(f"{folder}/index")
    return folder


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of a folder of token files: id, start (tokens of all documents
    before it), n_tokens, and ids (little-endian unsigned 32-bit)."""
    index = spark.read.parquet(f"{folder}/index")
    kind = index.schema["first_id"].dataType.simpleString()
    # One row a file.
    before = F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")
    files = index.select("file", before.alias("start")).repartitionByRange(max(1, index.count()), "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = TokenFileReader(row["file"])
                yield from documents(reader, row["start"])
                reader.close()

    def documents(reader: TokenFileReader, base: int) -> Iterator[pa.RecordBatch]:
        table = reader.documents.combine_chunks()
        ends = np.cumsum(table["n_tokens"].to_numpy())
        at = 0
        while at < len(ends):
            start = int(ends[at - 1]) if at else 0
            until = max(at + 1, int(np.searchsorted(ends, start + _READ_TOKENS, "right")))
            borders = np.concatenate([[start], ends[at:until]])
            ids = reader.tokens(start, int(borders[-1]))
            offsets = pa.py_buffer((4 * (borders - start)).astype("i4"))
            columns = {
                id_col: table["id"].slice(at, until - at).combine_chunks(),
                "start": pa.array(base + borders[:-1], pa.int64()),
                "n_tokens": pa.array(np.diff(borders), pa.int64()),
                "ids": pa.Array.from_buffers(pa.binary(), until - at, [None, offsets, pa.py_buffer(ids)]),
            }
            yield pa.RecordBatch.from_pydict(columns)
            at = until

    return files.mapInArrow(run, f"`{id_col}` {kind}, start long, n_tokens long, ids binary")
