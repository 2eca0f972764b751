"""Corpus jobs against plain versions, on tables with nulls, repeated rows and repeated keys."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelstats.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(odd):
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    return [(r["doc_id"], r["text"] or "") for r in table.to_pylist()]


def ids_of(name, texts, end=()):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [[*tokenizer.encode(t, add_special_tokens=False).ids, *end] for _, t in texts]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_shards(spark, odd, texts):
    got = jobs.shard_documents(spark, odd).collect()
    plain = Counter((i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == plain
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(40)]
    assert len(slots) <= 40 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_exact_duplicates(spark, odd, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t.translate(LOWER)].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    plain = Counter()
    for i, t in texts:
        t = t.translate(LOWER)
        plain[i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()] += 1
    got = jobs.exact_duplicates(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(map(tuple, got.collect())) == plain


def test_packed_pieces(spark, odd, texts):
    _, ids = ids_of("byte_bpe_50k.json", texts, [1])
    by_doc = defaultdict(list)
    for (i, _), own in zip(texts, ids):
        by_doc[i].append(own)
    got = jobs.pack_corpus(spark, odd).collect()
    assert sum(r.length for r in got) == sum(map(len, ids))
    filled = defaultdict(list)
    for r in got:
        end = r.start + r.length
        assert any(len(x) == r.doc_tokens and zlib.crc32(packed(x[r.start : end])) == r.ids_crc32 for x in by_doc[r.doc_id])
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_encoded_documents(spark, odd, texts):
    tokenizer, ids = ids_of("word_bpe_49k.json", texts)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    plain = Counter(
        (i, len(x), sha(packed(x)), sha(tokenizer.decode(x, skip_special_tokens=False).encode())) for (i, _), x in zip(texts, ids)
    )
    got = jobs.encode_documents(spark, odd).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, got.collect())) == plain


def test_token_files(spark, odd, texts):
    _, ids = ids_of("word_bpe_49k.json", texts, [1])
    got = sorted(jobs.corpus_token_files(spark, odd).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (i, len(x), zlib.crc32(packed(x))) for (i, _), x in zip(texts, ids)
    )
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_judged_urls(spark, odd):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    plain = Counter()
    for page in pq.read_table(f"{odd}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        _, found, rest = (page["url"] or "").partition("://")
        rest = rest.partition("#")[0].partition("?")[0] if found else ""
        host, slash, path = rest.partition("/")
        host, path = host.translate(LOWER), slash + path
        fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        plain[page["page_id"], host, path, best and best[0] + best[1], best and best[2]] += 1
    got = jobs.judge_page_urls(spark, odd).collect()
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got) == plain


def test_toxicity_folds(spark, odd, texts):
    got = jobs.toxicity_scores(spark, odd).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in texts)
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        assert r.doc_id is None or r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_nearest_vectors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    ids = np.array([r["vec_id"] for r in table])
    whole = np.floor(np.array([r["embedding"] for r in table], np.float64) * 64).astype(np.int64)
    plain = set()
    for query, vector in zip(ids.tolist(), whole):
        if query % 20 == 0:
            scores = whole @ vector
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
            plain |= {(query, rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(order, 1)}
    got = jobs.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(plain) and set(map(tuple, got)) == plain
