"""Corpus operators against brute force, round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reelstats.llm import (
    exact_dedup,
    hidden_markov,
    packing,
    retrieval,
    sharding,
    simhash,
    toxicity,
    trie_bpe,
    url_filter,
    wrappers,
)
from reelstats.llm.components import connected_components
from reelstats.llm.texts import prepare_text_session

WORDS = "the of and to river stone light under winter house seven green walk long night open".split()

# Made up for the tests: nulls, empty, very long, repeated and odd texts.
TEXTS = [
    None, "", " \n\t", "Same Text", "same text", "SAME TEXT", "ÄÖ same", "äö same", "a", "a" * 3000,
    "word " * 4000, "two  spaces \n\n here ", "it's 12 o'clock, isn't it?!", "a<|endoftext|>b", "漢字 かな 😀 é",
    *[" ".join(WORDS[(i * j + j) % 16] for j in range(5, 5 + 3 * i)) for i in range(1, 40)],
]


@pytest.fixture(scope="module")
def text_spark(spark):
    return prepare_text_session(spark)


@pytest.fixture(scope="module")
def docs(text_spark):
    rows = [(i, t, i * 2, "x") for i, t in enumerate(TEXTS)]
    return text_spark.createDataFrame(rows, "doc_id long, text string, maybe long, key string").repartition(3, "doc_id")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def ids_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_exact_duplicates_match_brute_force(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[lowered(t)].append(i)
    want = {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    for bits in (1 << 20, 4096):  # the small filter takes most rows for possible repeats
        got = exact_dedup.mark_duplicates(docs, filter_bits=bits).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(TEXTS)
        kept = exact_dedup.drop_duplicates(docs, filter_bits=bits)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_repeated_rows_leave_one(text_spark):
    rows = text_spark.createDataFrame([(None, "x"), (None, "X"), (3, "y"), (3, "y")], "doc_id long, text string")
    assert sorted(r.text.lower() for r in exact_dedup.drop_duplicates(rows).collect()) == ["x", "y"]


def test_ring_balances_rows_and_gives_gapless_slots(text_spark):
    from pyspark.sql import functions as F

    # A third of all rows share one key.
    keys = text_spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    slots = defaultdict(list)
    for r in sharding.assign_shards(keys, "k", {}, 7).collect():
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_ring_with_slack_moves_few_rows():
    counts = {t: 3 for t in range(1 << sharding.TICK_BITS)}

    def owners(shards):
        parts = sharding.place_ticks(counts, shards, 64, 0.25)
        return {(t, i): s for t, a, b, s, _ in parts for i in range(a, b)}

    before, after = owners(10), owners(11)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.3  # dealing by remainder would move nine tenths
    assert max(Counter(after.values()).values()) <= 1.25 * len(after) / 11 + 2


def test_packing_holds_every_token_once(docs, tokenizers):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    pieces = packing.pack_documents(docs, window=64)
    found = defaultdict(dict)
    for r in pieces.collect():
        assert r.doc_tokens == len(want[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id][r.start] = bytes(r.ids)
    assert {i: b"".join(p for _, p in sorted(ps.items())) for i, ps in found.items()} == {
        i: ids_bytes(t) for i, t in want.items()
    }
    sequences = sorted(packing.packed_sequences(pieces).collect(), key=lambda r: r.sequence_id)
    assert [r.n_tokens for r in sequences[:-1]] == [64] * (len(sequences) - 1)
    assert sum(r.n_tokens for r in sequences) == sum(map(len, want.values()))
    assert all(len(r.ids) == 4 * r.n_tokens for r in sequences)


def test_texts_of_rare_words_are_encoded_as_fast_as_the_library_does(tokenizers):
    encoder = packing.TextEncoder(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))

    def seconds(encode, run):  # no word comes twice
        texts = [" ".join(f"{chr(97 + run)}{chr(97 + i % 26)}q{chr(97 + j % 26)}z{chr(97 + j // 26)}{'xk'[i // 26]}" for j in range(500))
                 for i in range(52)]
        start = time.process_time()
        for text in texts:
            encode(text)
        return time.process_time() - start

    own = min(seconds(encoder.encode, run) for run in range(5))
    assert own < 1.5 * min(seconds(encoder.encoding.encode_ordinary, run) for run in range(5, 10))


def test_packed_texts_split_at_white_space_as_the_library_does(tokenizers):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    encoder = packing.TextEncoder(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rng = random.Random(4)
    parts = ["a", "B", "é", "中", "1", "٣", " ", "  ", "\n", "\t", "\r\n", "'s", "'S", "'ll", "'", "\u00a0", "\u0085", "!", "😀", "the"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert encoder.encode(text) == ids_bytes(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_word_bpe_equals_the_library(docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: (bytes(r.ids), r.decoded) for r in trie_bpe.encode_texts(docs, path).collect()}
    for i, t in enumerate(TEXTS):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (ids_bytes(ids), tokenizer.decode(ids, skip_special_tokens=False)), t


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints, most):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups_match_brute_force(docs):
    prints = {i: slow_fingerprint(t) for i, t in enumerate(TEXTS)}
    want = components_of(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_links_survive_split_groups(text_spark, monkeypatch):
    monkeypatch.setattr(simhash, "_GROUP", 20)
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    # One dense group: all within a few bits of a common fingerprint.
    prints = {i: base ^ sum(1 << int(b) for b in rng.choice(40, int(rng.integers(1, 6)), False)) for i in range(150)}
    entries = text_spark.createDataFrame([(i, p) for i, p in prints.items()], "node long, fingerprint long")
    links = simhash.close_links(entries, 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = components_of(prints, 4)
    assert {i: got.get(i, i) for i in prints} == want


def test_components_of_a_chain_and_a_star(text_spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(text_spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_url_rules_match_a_plain_scan(text_spark):
    rules = [
        url_filter.Rule("org", "/", "allow"),
        url_filter.Rule("a.org", "/x", "block"),
        url_filter.Rule("b.a.org", "/x/y", "allow"),
        url_filter.Rule("com", "/spam", "block"),
    ]
    urls = [None, "", "no host", "http://A.ORG/x", "http://b.a.org/x/yz?q", "http://xa.org/x", "https://c.com/spa", "http://org",
            "http://d.com/spam#x", "x://com/spam/" + "p" * 5000, "http://" + "s." * 3000 + "a.org/x/"] + [
            f"http://h{i}.{t}/{p}{i}" for i in range(60) for t in ("a.org", "com", "net") for p in ("x", "spam", "z")]
    pages = text_spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        parts = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (lowered(parts[1]), parts[2]) if parts else ("", "")
        fitting = [x for x in rules if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fitting, key=lambda x: len(x.key), default=None)
        assert tuple(r)[1:] == (host, path, best and best.key, best.verdict if best else "allow")
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_top_k_matches_brute_force(text_spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BUCKET", 64)
    rng = np.random.default_rng(5)
    lengths = rng.gamma(1.0, 20, 700)
    vectors = [[float(x) for x in np.floor(v)] for v in rng.normal(size=(700, 12)) * lengths[:, None]]
    vectors[5:250] = [vectors[4]] * 245  # many copies of one vector
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [0.0] * 12)]
    table = text_spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {i: np.array(v) for i, v in rows[:700] + rows[-1:]}
    got = defaultdict(list)
    for r in retrieval.top_k(table, table.filter("vec_id % 20 = 0"), 9).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:9]
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_top_k_of_long_vectors_is_exact(text_spark):
    large = float((1 << 25) + 1)
    rows = [(0, [large, 1.0]), (1, [large - 1, 3.0]), (2, [large - 2, 5.0]), (3, [1.0, -large])]
    table = text_spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in retrieval.top_k(table, table.filter("vec_id = 0"), 3).sort("rank").collect()]
    assert got == [(i, int(large) * int(v[0]) + int(v[1])) for i, v in rows[1:]]
    # Two vectors of any length: exact where a long holds the score, else its ends.
    longer = text_spark.createDataFrame([(4, [1e12, 7.0]), (5, [-1e200, 1.0]), (6, [3e9, 3.0]), (7, [3e200, 0.0])], table.schema)
    found = {(r.query_id, r.vec_id): r.score for r in retrieval.top_k(table.union(longer), table.union(longer), 8).collect()}
    vectors = {r.vec_id: [int(x) for x in r.embedding] for r in table.union(longer).collect()}
    end = 2**63 - 1
    assert found == {
        (a, b): max(-end, min(end, sum(x * y for x, y in zip(vectors[a], vectors[b])))) for a in vectors for b in vectors if a != b
    }


def test_toxicity_on_texts_kept_from_training():
    rng = np.random.default_rng(7)
    # Made-up prose; the second half is marked toxic and holds made-up insults.
    prose = [" ".join(rng.choice(WORDS, 60)) for _ in range(600)]
    texts = prose[:300] + [t + " you " + str(rng.choice(["dunderhead", "nincompoop"])) for t in prose[300:]]
    labels = [0] * 300 + [1] * 300
    order = rng.permutation(600)
    train, held_out = order[:400], order[400:]
    model = toxicity.fit([texts[i] for i in train], [labels[i] for i in train], 0.5)
    right = [(model.score(texts[i]) >= 0.5) == labels[i] for i in held_out]
    assert np.mean(right) > 0.95
    assert 0 <= model.score(None) <= 1 and 0 <= model.score("x" * 3_000_000) <= 1
    assert toxicity.fit(["a"], [0], 0.1).score("b") == pytest.approx(0.1)


def page(i, body):
    return (
        f'<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home {i % 2}</a></nav>'
        f'<div>Our shop is open daily</div><article><h1>Story {i}</h1>{body}</article><div class="comments"><p>nice {i}</p></div>'
        f"<footer>&copy; site {i}</footer></body></html>"
    )


def test_page_texts_without_template(text_spark):
    pages = [(i, f"http://a.com/{i}", page(i, f"<p>Text &amp; <b>more</b>\n {i}<p>Last {i}")) for i in range(8)]
    pages += [(90, None, None), (91, "http://b.com/", ""), (92, "http://a.com/x", "<div>" * 3000 + "deep"), (93, "http://b.com/", "plain <b")]
    table = text_spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.page_texts(table).collect()}
    assert {i: got[i] for i in range(8)} == {i: f"Story {i}\nText & more {i}\nLast {i}" for i in range(8)}
    assert (got[90], got[91], got[92], got[93]) == ("", "", "deep", "plain")


def plain_texts(sources):
    """The texts of one host's pages."""
    wrapper = wrappers.Wrapper()
    parsed = [wrappers.Page(s, wrapper.shapes) for s in sources]
    wrapper.learn(parsed)
    return [wrapper.content(p) for p in parsed]


def test_headings_and_links_in_an_article_stay():
    body = "<h2>Summary</h2><p>Text {0}</p><ul><li><a href=/1>Link 1</a></li></ul><h2>Sources</h2>"
    texts = plain_texts([page(i, body.format(i)) for i in range(6)])
    assert texts == [f"Story {i}\nSummary\nText {i}\nLink 1\nSources" for i in range(6)]


@pytest.mark.parametrize("pages", [2, 3, 9])
def test_template_goes_from_two_pages_on(pages):
    sources = [f"<div>Our shop is open</div><div><h1>Story {i}</h1><p>Text {i}</p></div><p>All rights reserved</p>" for i in range(pages)]
    assert plain_texts(sources) == [f"Story {i}\nText {i}" for i in range(pages)]


def test_pages_with_very_many_blocks():
    plain = ["".join(f"<p>{i} {n}</p>" for n in range(20_000 + i)) for i in range(2)]
    assert [t.count("\n") for t in plain_texts(plain)] == [19_999, 20_000]
    # No two neighbours alike, and no equal ends.
    mixed = ["".join("<ul>" + f"<li>{i} {n}</li>" * (1 + n * (i + 3) % 7) + "</ul>" for n in range(3000)) for i in range(2)]
    assert [t.count("\n") + 1 for t in plain_texts(mixed)] == [sum(1 + n * (i + 3) % 7 for n in range(3000)) for i in range(2)]


def slow_match(a, b):
    """Most corresponding nodes of two trees given as (tag, children)."""
    if a[0] != b[0]:
        return 0
    best = defaultdict(int)
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + slow_match(x, y))
    return 1 + best[len(a[1]) - 1, len(b[1]) - 1]


def test_tree_matching_equals_brute_force():
    rng = np.random.default_rng(8)

    def tree(depth):
        return "pqr"[rng.integers(3)], [tree(depth - 1) for _ in range(rng.integers(5) if depth else 0)]

    def number(t):
        return shapes.of(t[0], [number(x) for x in t[1]])

    for _ in range(300):
        shapes = wrappers.Shapes()
        a, b = ("p", tree(3)[1]), ("p", tree(3)[1])
        assert shapes.match(number(a), number(b)) == slow_match(a, b) == len(shapes.align(number(a), number(b)))


# Made up for the tests: markup with missing closing tags.
@pytest.mark.parametrize(
    "hidden",
    [
        "<datalist><option value=a>A<option value=b>B</datalist>",
        "<div><option>A</div>",
        '<svg viewBox="0 0 1 1"/>',
        "<svg width=5/><path d=x></svg>",
        "<svg><g><path/></g><title/><svg/></svg>",
        "<svg><path>",
        "<div><button>A<div>B</div></div>",
        '<button>A<script>"</button>"</script>B</button>',
        "<select><option>A<option>B</select>",
        "<template><div>A</div><template>B</template>C</template>",
    ],
)
def test_hidden_elements_end_where_html_ends_them(hidden):
    assert plain_texts([f"<body>{hidden}<p>Story</p>"]) == ["Story"]


def test_head_without_its_end():
    assert plain_texts(["<html><head><meta charset=utf-8><title>T</title><link href=x><h1>Story</h1><p>Text"]) == ["Story\nText"]
    assert plain_texts(["<head><title>T</title>Text"]) == ["Text"]


@pytest.mark.parametrize(
    "body",
    [
        '<div class="content no-sidebar"><h1>Story {0}</h1><p>Text {0}</p></div>',
        '<div class="site has-sidebar"><article><h1>Story {0}</h1><p>Text {0}</p></article></div>',
        '<div class="search-results"><h1>Story {0}</h1><p>Text {0}</p></div>',
        '<article><header class="entry-header"><h1>Story {0}</h1></header><p>Text {0}</p></article>',
        '<article><header class="header"><h1>Story {0}</h1></header><p class="notice">Text {0}</p></article>',
        '<div class="sidebar"><div class="related"><main><h1>Story {0}</h1><p>Text {0}</p></main></div></div>',
        '<div class="box ad">Buy {0}</div><article><h1>Story {0}</h1><p>Text {0}</p></article><div id=comments><p>Nice {0}</p></div>',
    ],
)
def test_names_leave_articles_alone(body):
    assert plain_texts([body.format(i) for i in range(6)]) == [f"Story {i}\nText {i}" for i in range(6)]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_copies_of_a_short_article_keep_their_text(tag):
    story = lambda i: f"<{tag}><h1>Story {i}</h1><p>Text {i}</p></{tag}>"
    around = "<div>Our shop is open daily</div><div class=ad>A long advert that changes, number {0}</div>{1}<footer>A long footer that changes, number {0}</footer>"
    numbers = [0] * 12 + [1, 2, 3, 4]
    got = plain_texts([around.format(i, story(n)) for i, n in enumerate(numbers)])
    assert got == [f"Story {n}\nText {n}" for n in numbers]


def test_language_model_scores(text_spark):
    rng = np.random.default_rng(9)
    # Two made-up languages that never share a text.
    first, second = [f"aa{i}" for i in range(40)], [f"zz{i}" for i in range(40)]
    texts = [" ".join(rng.choice(first if i % 2 else second, 30)) for i in range(300)] + [None, "", "New unseen words"]
    table = text_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in hidden_markov.score_texts(table, table["doc_id"] % 7 != 2, states=4).collect()}
    words = {i: [*lowered(t).split(), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(ws)
        assert got[i].n_known == sum(counts[w] > 0 for w in ws) and got[i].train_tokens == total
    held_out = [i for i in range(300) if i % 7 == 2]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out) + 3 * len(held_out)


def test_language_model_learns_from_every_block(text_spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "BLOCK_CHARS", 5000)
    rng = np.random.default_rng(10)
    # Three made-up languages that never share a text; the table starts with many texts of one.
    kinds = ["cc"] * 100 + ["aa", "zz"] * 150
    texts = [" ".join(f"{kind}{i}" for i in rng.integers(0, 40, 30)) for kind in kinds]
    table = text_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    scores = hidden_markov.score_texts(table, table["doc_id"] % 7 != 2, states=4).collect()
    gains = [r.score - r.base_score for r in scores if r.doc_id % 7 == 2 and r.doc_id >= 100]
    assert np.mean(gains) > 5


def test_language_model_keeps_long_texts_together(text_spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "BLOCK_CHARS", 5120)
    texts = ["word " * 40 if i % 100 == 0 else "a few" for i in range(4000)]
    table = text_spark.createDataFrame([(i, True, t) for i, t in enumerate(texts)], "id long, train boolean, text string")
    blocks = hidden_markov.text_blocks(table.coalesce(1)).orderBy("block").collect()
    assert sorted(i for b in blocks for i in b.ids) == list(range(4000))
    assert len({b.block for b in blocks}) == len(blocks)
    # One long text makes every other text of its block wait; only the last block may mix them.
    assert len(blocks) > 4 and all(len(set(b.lengths)) == 1 for b in blocks[:-1])


def test_forward_recursion_sums_over_all_paths():
    from itertools import product

    rng = np.random.default_rng(11)
    model = hidden_markov.Model(
        rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(hidden_markov.CLASSES), 3).T
    )
    seen, lengths = np.array([4, 9, 4, 0, 7, 0]), np.array([4, 2])
    got, _, _ = hidden_markov._Lattice(seen, lengths).forward(model)
    for text, value in zip((seen[:4], seen[4:]), got):
        total = sum(
            model.first[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(model.classes[c, s] for c, s in zip(text, p))
            for p in product(range(3), repeat=len(text))
        )
        assert value == pytest.approx(math.log(total))


def test_expected_counts_sum_over_all_paths():
    from itertools import product

    rng = np.random.default_rng(12)
    model = hidden_markov.Model(
        rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(hidden_markov.CLASSES), 3).T
    )
    seen, lengths = np.array([4, 9, 4, 0, 7, 0, 9, 9, 0]), np.array([4, 2, 3])
    first, moves, classes, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((hidden_markov.CLASSES, 3)), 0.0
    for text in np.split(seen, np.cumsum(lengths)[:-1]):
        weights = {
            p: model.first[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(model.classes[c, s] for c, s in zip(text, p))
            for p in product(range(3), repeat=len(text))
        }
        total = sum(weights.values())
        likelihood += math.log(total)
        for path, weight in weights.items():
            first[path[0]] += weight / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight / total
            for c, s in zip(text, path):
                classes[c, s] += weight / total
    got = hidden_markov._Lattice(seen, lengths).expected(model)
    for value, wanted in zip(got, (first, moves, classes, likelihood)):
        assert np.allclose(value, wanted)


def test_training_ends_at_a_likelihood_that_is_no_number(text_spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_expected_counts", lambda blocks, model: np.full((10 + hidden_markov.CLASSES, 8), np.nan))
    table = text_spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    with pytest.raises(ArithmeticError):
        hidden_markov.score_texts(table, table["doc_id"] > 0)


@pytest.mark.parametrize("rows", [[]])
def test_empty_tables(text_spark, tokenizers, rows):
    docs = text_spark.createDataFrame(rows, "doc_id long, text string")
    pages = text_spark.createDataFrame(rows, "page_id long, url string, html string")
    vectors = text_spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    results = [
        exact_dedup.mark_duplicates(docs), exact_dedup.drop_duplicates(docs), sharding.assign_shards(docs, "doc_id", {}, 4),
        packing.packed_sequences(packing.pack_documents(docs)), simhash.near_duplicates(docs), simhash.keep_representatives(docs),
        trie_bpe.encode_texts(docs, os.path.join(tokenizers, "word_bpe_49k.json")), wrappers.page_texts(pages),
        url_filter.judge_urls(pages, [url_filter.Rule("org", "/", "block")]), retrieval.top_k(vectors, vectors, 3),
        hidden_markov.score_texts(docs, docs["doc_id"] > 0),
        toxicity.score_texts(docs, toxicity.train(docs, docs.selectExpr("doc_id", "1 as toxic"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


#: Names that the operators use for columns of their own.
CLASHING = (
    "row id key block words maybe sha group node part ids train label at start winner host keys best v needed size shard "
    "component fingerprint sequence_id offset score rank n_tokens keep_id kept count"
).split()


def with_clashing_columns(table):
    """The rows with one column more for each such name, every other value null."""
    from pyspark.sql import functions as F

    own = {c.lower() for c in table.columns}
    extra = [F.when(F.rand(1) < 0.5, F.lit(7)).alias(c) for c in CLASHING if c not in own]
    return table.select("*", *extra)


def test_null_ids_repeated_rows_and_clashing_columns(text_spark, tokenizers):
    # Made up for the test: ids are missing or repeated, and so are whole rows.
    rows = [(None, None), (None, "river stone light house"), (None, "river stone light house"), (1, "a b c"), (1, "a b c"),
            (2, "A b C"), (3, None), (3, ""), (4, "x" * 200_000), (5, "word " * 50_000)]
    docs = text_spark.createDataFrame(rows, "doc_id long, text string")
    pages = docs.selectExpr("doc_id as page_id", "'http://a.org/' || text as url", "'<p>' || text as html")
    vectors = docs.selectExpr("doc_id as vec_id", "array(double(length(text)), 2D) as embedding")
    words = os.path.join(tokenizers, "word_bpe_49k.json")
    labels = text_spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(with_clashing_columns(docs), with_clashing_columns(labels))
    rules = [url_filter.Rule("org", "/", "block")]
    jobs = {
        "shards": (docs, len(rows), lambda t: sharding.assign_shards(t, "doc_id", {"text": t["text"]}, 3)),
        "equal texts": (docs, len(rows), exact_dedup.mark_duplicates),
        "pieces": (docs, None, packing.pack_documents),
        "near-duplicates": (docs, len(rows), simhash.near_duplicates),
        "ids": (docs, len(rows), lambda t: trie_bpe.encode_texts(t, words)),
        "toxicity": (docs, len(rows), lambda t: toxicity.score_texts(t, model)),
        "likelihood": (docs, len(rows), lambda t: hidden_markov.score_texts(t, t["doc_id"] > 1)),
        "page texts": (pages, len(rows), wrappers.page_texts),
        "urls": (pages, len(rows), lambda t: url_filter.judge_urls(t, rules)),
        "search": (vectors, None, lambda t: retrieval.top_k(t, t.filter("vec_id % 2 = 0"), 3)),
    }
    for name, (table, count, job) in jobs.items():
        plain, crowded = (sorted(map(repr, job(t).collect())) for t in (table, with_clashing_columns(table)))
        assert plain == crowded, name
        assert count is None or len(plain) == count, name


def test_stages_keep_clashing_columns_and_rows_without_id(text_spark, data_root):
    import corpus_pipeline

    # Made up for the test.
    rows = [(None, None), (None, "river stone light house"), (1, "a b c d e"), (1, "a b c d e"), (2, "A b C d e"), (3, "night walk")]
    docs = with_clashing_columns(text_spark.createDataFrame(rows, "doc_id long, text string"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(text_spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == columns
    assert sorted((r.text or "").lower() for r in docs.collect()) == ["", "a b c d e", "night walk", "river stone light house"]
    packed = corpus_pipeline.STAGES[-1][1](text_spark, docs, f"{data_root}/sf0.001").collect()
    assert sorted(i or 0 for r in packed for i in r.doc_ids) == [0, 0, 2, 3]


def test_pipeline_keeps_clean_documents(text_spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = text_spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(text_spark, docs, folder)
        assert docs.columns == columns
        now = docs.count()
        assert 0.7 * before < now <= before
        before = now
    total = corpus_pipeline.run(text_spark, folder)
    assert {i for r in total.collect() for i in r.doc_ids} == {r.doc_id for r in docs.collect()}
