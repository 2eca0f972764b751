"""Host and path rules held in Bloom filter cascades.

A rule names a host and the start of a path; it fits that host, its subdomains
and every path that begins so. Each url has a few possible rule keys: the ends
of its host joined with the starts of its path. All such keys of the corpus are
the key universe.

A cascade stores which keys of that universe are rules. Its first filter holds
the rules, the second the universe's keys that the first takes for rules, the
third the rules that the second catches, and so on until none is left. The
answer for any url of the corpus is then exact and needs no join: the filters
travel with the expression. Their size follows the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.texts import ascii_lower
from reelstats.session import checkpoint_root


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, how many hash functions, and their seed."""

    bits: bytes
    hashes: int
    seed: int

    def may_hold(self, key: Column) -> Column:
        size = 8 * len(self.bits)
        found = F.lit(True)
        for i in range(self.hashes):
            at = _position(key, self.seed, i, size)
            byte = F.conv(F.hex(F.substr(F.lit(bytearray(self.bits)), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10)
            found = found & (F.getbit(byte.cast("int"), at.bitwiseAND(7).cast("int")) == 1)
        return found


def _position(key: Column, seed: int, i: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(size))


def _fill(keys: DataFrame, count: int, miss_rate: float, seed: int) -> Level:
    """A filter over the ``key`` column; its bits are gathered in 4 KB pieces."""
    per_key = max(1.0, -math.log(miss_rate) / math.log(2) ** 2)
    size = 64 * math.ceil(count * per_key / 64)
    hashes = max(1, round(per_key * math.log(2)))
    places = F.array(*[_position(F.col("key"), seed, i, size) + 1 for i in range(hashes)])
    pieces = (
        keys.select(F.explode(places).alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        .collect()
    )
    found = bytearray(-(-size // 32768) * 4096)
    for p in pieces:
        found[(p["piece"] - 1) * 4096 : p["piece"] * 4096] = p["bits"]
    return Level(bytes(found[: size // 8]), hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> list[Level]:
    """Filters that tell the listed keys from all others of the universe.

    Both tables have one column ``key`` without repeats. The first filter lets
    about as many other keys pass as there are listed ones, whatever the
    universe's size; each later one halves what is left.
    """
    checkpoint_root(listed.sparkSession)
    levels: list[Level] = []
    held, other = listed, universe.join(listed, "key", "left_anti")
    count = listed.count()
    while count:
        rate = 0.5 if levels else min(0.5, count / max(1, universe_size))
        levels.append(_fill(held, count, rate, seed=len(levels)))
        held, other = other.filter(levels[-1].may_hold(F.col("key"))).checkpoint(), held
        count = held.count()
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Exact membership for keys of the universe the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(~levels[i].may_hold(key), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` or for null."""
    pattern = r"://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def rule_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Keys of every rule that could fit, longest first.

    Ends of the host and starts of the path are taken only in lengths that
    some rule has, so a very long url has no more keys than a short one.
    """
    most = max((r.host.count(".") + 1 for r in rules), default=0)
    lengths = sorted({len(r.path) for r in rules})
    ends = [F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n)) for n in range(1, most + 1)]
    starts = [F.when(F.length(path) >= n, F.substr(path, F.lit(1), F.lit(n))) for n in lengths]
    keys = F.array_compact(F.array(*[F.concat(e, s) for e in ends for s in starts]).cast("array<string>"))
    return F.array_sort(F.array_distinct(keys), lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule and verdict.

    The longest fitting rule decides. A url that no rule fits is not listed and
    allowed, with a null rule. Rules must be distinct; repeated pages are judged
    each, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = split_url(pages[url_col])
    urls = pages.select(pages[id_col].alias(id_col), host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    size = universe.count()
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    fitting = []
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string")
        levels = build_cascade(listed, universe, size)
        longest = F.get(F.filter("keys", lambda k: is_listed(levels, k)), F.lit(0))
        fitting.append(F.struct(longest.alias("rule"), F.lit(verdict).alias("verdict")))
    best = F.array_sort(
        F.filter(F.array(*fitting), lambda x: x["rule"].isNotNull()),
        lambda a, b: F.length(b["rule"]) - F.length(a["rule"]),
    )
    return keyed.withColumn("best", F.get(best, F.lit(0))).select(
        id_col,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
