"""URL filters over an index of literal tokens.

Every rule is a pattern with at least the literal text an address must hold to match.
A rule is filed under its rarest literal token, rarity being counted over the addresses
to be judged. An address is cut into tokens, each token looks up its few rules, and only
those run their regular expression. A rule without a usable token is tried on every
address.

Rules come as a Python list: configuration that the caller already holds in memory. It
travels with the plan as one literal, so judging is a single scan without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import let, lower_ascii

TOKEN = r"[0-9a-z]+"
CANDIDATES = "array<struct<token:string, regex:string, rule:string, verdict:string, rank:int>>"

#: Address fragments of link farms and pill shops; ``*`` stands for any text.
SPAM_PATTERNS = [
    "*.cheap-pills.*", "*.spam-farm.*", "*-casino-*", "*.casino-*", "*/casino/*",
    "*-viagra-*", "*/viagra/*", "*/payday-loans/*", "*/free-porn/*",
]


@dataclass(frozen=True)
class UrlRule:
    """``text`` as given; ``regex`` is searched in ``.host/path``; among matching rules
    the highest ``rank`` wins, then the lesser text."""

    text: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def prefix_rule(text: str, verdict: str) -> UrlRule:
    """``host/path``: the host with all its subdomains, where the path starts with the
    rule's. Longer rules outrank shorter ones."""
    bounded = re.sub(r"[0-9A-Za-z]+$", "", text)  # the last word may go on in the address
    return UrlRule(text, verdict, r"^[^/]*\." + quote(text), tuple(re.findall(TOKEN, bounded.lower())), 1000 + len(text))


def wildcard_rule(text: str, verdict: str) -> UrlRule:
    """A fragment searched anywhere in ``.host/path``, lower case; ``*`` is any text."""
    tokens = re.findall(rf"(?<![0-9a-z*]){TOKEN}(?![0-9a-z*])", text)  # whole in any address that matches
    regex = "(?is)^" + ".*".join(map(quote, text.split("*"))) + "$"
    return UrlRule(text, verdict, regex, tuple(tokens), 0)


def quote(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z/_])", r"\\\1", text)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or an address without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)://(.*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def tokens_of(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(TOKEN), F.lit(0)))


def bucket(token: str, n: int) -> int:
    """As ``pmod(xxhash64(token), n)`` in Spark."""
    return int.from_bytes(xxhash.xxh64_digest(token, seed=42), "big", signed=True) % n


def bucket_of(index: Column, token: Column, n: int) -> Column:
    """The entries of an index of ``n`` buckets that may belong to ``token``: looking a token up
    takes the same time however many entries there are."""
    return index[F.pmod(F.xxhash64(token), F.lit(n)).cast("int")]


def token_counts(addresses: DataFrame, address: Column, rules: list[UrlRule]) -> dict[str, int]:
    """In how many addresses each token of the rules occurs; a row per rule token at most."""
    known = sorted({t for r in rules for t in r.tokens})
    n = 2 * len(known) + 1
    slots: list[list[str]] = [[] for _ in range(n)]
    for t in known:
        slots[bucket(t, n)].append(t)
    index = F.from_json(F.lit(json.dumps(slots)), "array<array<string>>")
    found = F.filter(tokens_of(address), lambda t: F.array_contains(bucket_of(index, t, n), t))
    rows = addresses.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the winning rule's text, else null) and
    ``verdict`` (the rule's, else ``default``); input columns of these names are replaced.

    Null and malformed addresses have no host, match nothing and get the default.
    """
    host, path = split_url(pages[url])
    address = F.concat(F.lit("."), host, path)
    counts = token_counts(pages, address, rules)
    filed: dict[str, list[dict]] = defaultdict(list)
    for r in rules:
        token = min(r.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        filed[token].append({"token": token, "regex": r.regex, "rule": r.text, "verdict": r.verdict, "rank": -r.rank})
    n = 2 * len(filed) + 1
    slots: list[list[dict]] = [[] for _ in range(n)]
    for token, entries in filed.items():
        slots[bucket(token, n)] += entries
    index = F.from_json(F.lit(json.dumps(slots)), f"array<{CANDIDATES}>")

    def best(a: Column) -> Column:
        fetched = F.flatten(F.transform(
            F.concat(F.array(F.lit("")), tokens_of(a)),
            lambda t: F.filter(bucket_of(index, t, n), lambda c: c["token"] == t)))
        matching = F.filter(fetched, lambda c: F.regexp_like(a, c["regex"]))
        return F.array_min(F.transform(matching, lambda c: F.struct(c["rank"], c["rule"], c["verdict"])))

    won = let(address, best)
    return pages.withColumns({"host": host, "path": path, "rule": won}).withColumns({
        "rule": F.col("rule.rule"), "verdict": F.coalesce(F.col("rule.verdict"), F.lit(default))})
