"""Byte-pair encoding of whole texts through a trie of their distinct words.

For any prefix of a word the encoding is known from its last token alone: what
stands before that token is the encoding of the shorter prefix. Distinct words
form a trie; a depth-first walk gives every node the last token of its prefix,
found from the states of its ancestors. Prefixes that words share are
so encoded once, and a word's tokens are read off backwards from its end.

A token may follow another only if no merge would have joined symbols across
their border first; that is decided from the merges that
built the two tokens.

The vocabulary file is that of a word-level BPE tokenizer: lower-case words
whose last symbol carries an end mark, white space dropped.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_NEVER = 1 << 60
_KEPT_WORDS = 300_000
#: What counts as one piece: English endings, letters in a row, one digit, other signs in a row.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Python splits texts at these, the tokenizer doesn't take them for white space.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.merged: dict[tuple[int, int], int] = {}  # pair -> rank of its merge
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> rank, left, right
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.merged[left, right] = rank
            self.made.setdefault(whole, (rank, left, right))
        texts = [t.removesuffix(self.end) for t in self.ids]
        self.starts = {t[:n] for t in texts for n in range(1, len(t) + 1)}
        self.length = {i: len(t.removesuffix(self.end)) for t, i in self.ids.items()}
        self.endings: dict[str, list[tuple[int, int]]] = {}
        self.border: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.words: dict[str, tuple[bytes, str]] = {}
        self.units: dict[str, tuple[bytes, str]] = {}

    def _edge(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """Tokens that stood at an edge of ``token`` while it was built, each
        with the rank of the merge that took it in. side: 1 left edge, 2 right."""
        steps = [(token, until)]
        while token in self.made:
            until = self.made[token][0]
            token = self.made[token][side]
            steps.append((token, until))
        return steps

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of a rank under ``until`` joins symbols across the border."""
        for a, a_taken in self._edge(left, 2, until):
            for b, b_taken in self._edge(right, 1, until):
                rank = self.merged.get((a, b))
                # Equal merges apply from the left, so one further left goes first.
                if rank is not None and rank < a_taken and (rank < b_taken or rank == b_taken != until):
                    return False
        return True

    def reachable(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if (known := self.whole.get(token)) is None:
            if token in self.made:
                rank, left, right = self.made[token]
                known = self.reachable(left) and self.reachable(right) and self._apart(left, right, rank)
            else:
                known = len(self.names[token].removesuffix(self.end)) == 1
            self.whole[token] = known
        return known

    def _ending(self, text: str) -> list[tuple[int, int]]:
        """(symbols, token) of every token that ``text`` may end in, longest first."""
        if (known := self.endings.get(text)) is None:
            found = [self.ids.get(text[at:]) for at in range(len(text.removesuffix(self.end)))]
            known = self.endings[text] = [(self.length[t], t) for t in found if t is not None and self.reachable(t)]
        return known

    def _last_token(self, tail: str, depth: int, states: list[int]) -> int:
        """The last token of the path of ``depth`` symbols that ends in ``tail``."""
        for size, token in self.endings.get(tail) or self._ending(tail):
            if size == depth:
                return token
            pair = states[depth - size], token
            if (fits := self.border.get(pair)) is None:
                fits = self.border[pair] = self._apart(*pair, _NEVER)
            if fits:
                return token
        raise ValueError(f"the vocabulary lacks a symbol of {tail!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word, given in the vocabulary's letters, with its tokens.

        The trie is held as the sorted list of its words, which is its
        depth-first order: the letters a word shares with the one before are the
        nodes it has in common with it, and their states stand already.
        """
        # Of the path's first d letters: last token, and the longest ending that a token starts with.
        states, tails = [0], [""]
        path = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, path):
                if a != b:
                    break
                shared += 1
            inner = len(word) - 1
            shared = min(shared, inner, len(states) - 1)
            del states[shared + 1 :], tails[shared + 1 :]
            tail = tails[-1]
            for depth in range(shared + 1, inner + 1):
                tail += word[depth - 1]
                while tail not in self.starts:
                    tail = tail[1:]
                tails.append(tail)
                states.append(self._last_token(tail, depth, states))
            tail += word[-1]
            while tail not in self.starts:
                tail = tail[1:]
            tokens = [self._last_token(tail + self.end, inner + 1, states)]
            at = inner + 1 - self.length[tokens[0]]
            while at:
                tokens.append(states[at])
                at -= self.length[states[at]]
            tokens.reverse()
            path = word
            yield word, tokens

    def pieces(self, unit: str) -> list[str]:
        """A text's pieces, in the vocabulary's letters."""
        unit = unicodedata.normalize("NFC", unit)
        # Letter by letter: a sigma at a word's end is lowered like any other.
        unit = unit.lower() if "Σ" not in unit else unit.replace("Σ", "σ").lower()
        if unit.isascii():
            return [p if p.isprintable() else self._lettered(p) for p in _PIECES.findall(unit)]
        return [self._lettered(p) for p in _PIECES.findall(unit)]

    def _lettered(self, piece: str) -> str:
        return piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts joined by spaces, end marks and special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))

    def learn(self, units: set[str]) -> None:
        """Encode the units not yet known; all their new words share one trie."""
        if len(self.units) > _KEPT_WORDS:
            self.units.clear()
            self.words.clear()
        if len(self.border) > 20 * _KEPT_WORDS:
            self.border.clear()
        cut = {u: self.pieces(u) for u in units if u not in self.units}
        new = {w for ws in cut.values() for w in ws if w not in self.words}
        for word, ids in self.encode_words(new):
            self.words[word] = array("I", ids).tobytes(), self.decode(ids)
        for unit, ws in cut.items():
            found = [self.words[w] for w in ws]
            if len(found) != 1:
                found = [(b"".join([x[0] for x in found]), " ".join([x[1] for x in found]))]
            self.units[unit] = found[0]

    def split(self, text: str) -> list[str]:
        """Parts that are encoded on their own: special tokens and words between white space."""
        if self.split_special and "<|" in text:
            parts = self.split_special.split(text)
            return [u for i, p in enumerate(parts) for u in ([p] if i % 2 else self._at_spaces(p))]
        return self._at_spaces(text)

    @staticmethod
    def _at_spaces(text: str) -> list[str]:
        return regex.split(r"\s+", text) if _NOT_SPACE.search(text) else text.split()

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers and their decoded text."""
        split = [self.split(t) for t in texts]
        self.learn({u for units in split for u in units if u not in self.special})
        known = self.units
        for name, i in self.special.items():
            known[name] = array("I", [i]).tobytes(), name
        for units in split:
            found = [known[u] for u in units]
            yield b"".join([x[0] for x in found]), " ".join([x[1] for x in found if x[0]])


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder a process, kept between tasks."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every row: id, ids (little-endian unsigned 32-bit), decoded.

    ``vocabulary`` is a file that every worker can open. A null text is encoded
    as an empty one: no ids, empty decoded text. Rows keep their partition.
    """
    return _encoded(docs, vocabulary, id_col, text_col, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoded_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`encode_texts`, with token count and SHA-256 digests of ids and decoded text."""

    def digest(ids: bytes, text: str) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, vocabulary, id_col, text_col, columns, digest)


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, columns: str, result) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}
    types = [kinds[c.split()[1]] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = [result(*x) for x in bpe.encode_batch(texts)]
            values = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], [id_col, *names])

    rows = docs.select(docs[id_col].alias(id_col), docs[text_col].alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {columns}")
