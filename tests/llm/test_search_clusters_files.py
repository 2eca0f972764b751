"""Lexical search, clustering and token files against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstats.llm import reversed_search, simplex_clusters, token_files
from reelstats.llm.texts import prepare_text_session

WORDS = "river stone light under winter house seven green walk long night Open ÄRA éa x1".split()


@pytest.fixture(scope="module")
def text_spark(spark):
    return prepare_text_session(spark)


def made_texts():
    """Made up for the tests: odd texts first, then random words, some texts repeated."""
    rng = random.Random(5)
    odd = [None, "", " \n\t", "stone " * 4000, "STONE-stone_x1", "a<|endoftext|>b", "stone\x1cnight\x1f light", "漢字 かな 😀 é", "b" * 3000]
    return odd + [" ".join(rng.choices(WORDS, k=rng.randrange(1, 40))) for _ in range(150)] * 2


def slow_search(docs, items, k):
    """Every document scored for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, all_terms = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("index_bytes", [4 << 20, 60])
def test_search_equals_scoring_every_pair(text_spark, monkeypatch, index_bytes):
    monkeypatch.setattr(reversed_search, "INDEX_BYTES", index_bytes)  # the small one needs several indexes
    docs = list(enumerate(made_texts()))
    items = [(1, "stone Night stone"), (2, "river, x1; Ära éa"), (3, None), (4, ""), (5, "absent"), (6, "walk long night " * 5)]
    table = text_spark.createDataFrame([(i, t, t) for i, t in docs], "doc_id long, text string, item_id string").repartition(5)
    asked = text_spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = reversed_search.search(table, asked, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == slow_search(docs, items, 7)


def test_search_without_documents_or_items(text_spark):
    docs = text_spark.createDataFrame([(1, "stone"), (None, "stone stone")], "doc_id long, text string")
    items = text_spark.createDataFrame([(1, "stone"), (1, "stone")], "item_id long, text string")
    assert reversed_search.search(docs.limit(0), items).collect() == []
    assert reversed_search.search(docs, items.limit(0)).collect() == []
    # The document without an id counts in the statistics but is never ranked.
    assert [r[:3] for r in reversed_search.search(docs, items).collect()] == [(1, 1, 1)]


def slow_clusters(rows, clusters, rounds):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            if own := [v for (_, v), (_, m) in zip(vectors, found) if m == n]:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = Counter()
    for d, n in found:
        inertia[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        ((i, n, d, inertia[n], inertia.total(), digest[n]) for (i, _), (d, n) in zip(vectors, found)), key=str
    )


@pytest.mark.parametrize("kind", ["groups", "copies", "few", "flat"])
def test_clusters_equal_plain_rounds(text_spark, kind):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(9, 12))
    vectors = {
        "groups": middles[rng.integers(9, size=300)] + rng.normal(size=(300, 12)) * 0.1,
        "copies": np.repeat(middles[:3], 40, 0),
        "few": middles[:4],
        "flat": np.outer(rng.normal(size=200), np.ones(12)),
    }[kind].tolist()
    rows = [(i if i else None, v) for i, v in enumerate(vectors)]
    # Vectors that take no part.
    odd = [(900, None), (901, []), (902, [1.0]), (903, [None] * 12), (904, [float("nan")] * 12), (905, [float("-inf")] * 12)]
    table = text_spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = simplex_clusters.cluster_vectors(table.repartition(4), clusters=6, width=12)
    assert sorted(map(tuple, got.collect()), key=str) == slow_clusters(rows, 6, 3)


def test_no_vectors_no_clusters_and_too_large_ones(text_spark):
    table = text_spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    assert simplex_clusters.cluster_vectors(table).collect() == []
    with pytest.raises(ValueError, match="too large"):
        simplex_clusters.cluster_vectors(table, width=2)


def test_apex_bounds_hold():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-60, 60, (200, 20))
    simplex = simplex_clusters.Simplex(vectors[:16])
    apexes = simplex.apexes(vectors.astype("f8"))
    lower, upper = simplex_clusters.bounds(apexes, apexes[:30])
    exact = ((vectors[:, None] - vectors[None, :30]) ** 2).sum(2)
    assert (lower <= exact + 1e-6).all() and (exact <= upper + 1e-6).all()
    assert (lower[:, simplex.pivots.shape[0] :] > 0.05 * exact[:, simplex.pivots.shape[0] :]).mean() > 0.9


@pytest.mark.parametrize("ids", [[7], [5] * 3000, list(range(2048)), [0, 2**32 - 1] * 9, [3] * 500 + [49407]])
def test_blocks_round_trip(ids):
    values = np.array(ids, "<u4")
    block = token_files.pack_block(values)
    assert (token_files.unpack_block(block) == values).all()
    rng = np.random.default_rng(1)
    skewed = (rng.pareto(1, 2048) * 50).astype("<u4")
    assert (token_files.unpack_block(token_files.pack_block(skewed)) == skewed).all()
    assert len(token_files.pack_block(skewed)) < 0.5 * skewed.nbytes


def test_token_files_hold_every_document_in_order(text_spark, scratch, monkeypatch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    monkeypatch.setattr(token_files, "FILE_DOCUMENTS", 20)  # several files a task
    texts = made_texts()
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(None, "night"), (30, "stone"), (30, "stone"), (30, None)]
    table = text_spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(6)
    token_files.write_token_files(table, vocabulary, scratch)
    assert {r.documents for r in text_spark.read.parquet(f"{scratch}/index").collect()} > {20}
    got = token_files.read_token_files(text_spark, scratch).orderBy("start").collect()
    want = Counter((i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in rows)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_a_file_can_be_read_from_any_place(tmp_path):
    path = str(tmp_path / "one.tokens")
    ids = np.random.default_rng(0).integers(0, 49408, 10_000).astype("<u4")
    writer = token_files.TokenFileWriter(path, pa.int64())
    for at in range(0, len(ids), 700):
        writer.add(at, ids[at : at + 700].tobytes())
    writer.close()
    reader = token_files.TokenFileReader(path)
    for start, end in [(0, 1), (2047, 2049), (4096, 10_000), (9_999, 10_000), (5, 5)]:
        assert (reader.tokens(start, end) == ids[start:end]).all()
    reader.close()


def test_token_files_of_an_empty_table(text_spark, scratch):
    table = text_spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(table, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), scratch)
    assert token_files.read_token_files(text_spark, scratch).collect() == []
