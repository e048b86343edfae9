"""Operators on pages, and packing, against plain versions and round trips."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketspark.llm.main_text import extract_main_text, main_text
from marketspark.llm.packing import Packer, WordIds, pack_documents
from marketspark.llm.queries import archived_pages
from marketspark.llm.url_rules import judge_urls, prefix_rule, wildcard_rule
from marketspark.llm.warc_archive import read_archive, write_archive

PAGES = "page_id long, url string, html string"


@pytest.fixture()
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_url_rules(spark):
    texts = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow")]
    rules = [prefix_rule(*t) for t in texts] + [wildcard_rule("*.cheap-pills.*", "block"), wildcard_rule("*/casino*", "block")]
    urls = [None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.ORG/es/x", "http://example.org/ES/", "http://example.org/en/1",
            "http://a.example.org/en/123?x#y", "http://example.org/en/21", "http://notexample.org/es/", "http://example.org", "http://org/",
            "http://x.com/fr/?a://b", "http://x.com/fr", "https://www.cheap-pills.net/", "http://x.net/casino99", "http://a.net/q?://b/casino",
            "http://b.org/\n/casino", "http://example.org:80/es/", "x://y://z.org/"] * 2
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], PAGES)
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    for g in got:
        rest = (g.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host):cut] if len(host) < cut else ""
        fits = [(len(t), t, v) for t, v in texts
                for h, p in [(t.partition("/")[0], "/" + t.partition("/")[2])]
                if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        other = ("*.cheap-pills.*", "block") if "cheap-pills" in host else ("*/casino*", "block") if "/casino" in path else (None, "allow")
        want = max(fits)[1:] if fits else other
        assert (g.host, g.path, g.rule, g.verdict) == (host.lower(), path, *want), g.url


ARTICLE = "<p>First part of a story, long enough to be seen as text by anyone.</p><p>The <b>sec</b>ond &amp; last\n part.</p>"
WANT = "First part of a story, long enough to be seen as text by anyone. The second & last part."


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain words", "plain words"),
    (f"<title>T</title><nav><ul><li><a href='/a'>A</a></ul></nav><article><h1>Head</h1>{ARTICLE}</article><footer>F", f"Head {WANT}"),
    (f"<script>if (a<b) '</p>'; \"<!--\"</script><header>Site</header><main>{ARTICLE}<div class='comments'><p>Me too! Me too! Me too! Me too! Me too! Me too! Me too!</p></div></main>", WANT),
    (f"<div id=sidebar><p>Side</p></div><article>{ARTICLE}<form><p>Join</p></form><p>End.</p></article><p>Stray</p>", f"{WANT} End."),
    (f"<ul><li><a href=x>One</a><li><a href=y>Two</a></ul><div class='cookie-notice'><p>Cookies.</p></div><div>{ARTICLE}</div>", WANT),
    ("<article><p>Tiny.</p></article>", "Tiny."), ("<p>a<br>b&nbsp;&#99;<!-- <p>no</p> --></p>", "a b c"),
])
def test_main_text(html, want):
    assert main_text(html) == want


@pytest.mark.parametrize("html, want", [
    (f"<div>{ARTICLE}</div><article><p>Read this too.</p></article>", WANT),
    (f"<article><h1><a href=x>Head</a></h1><p>By me</p><p>Today</p><p>Noon</p>{ARTICLE}</article><p>Stray", f"Head By me Today Noon {WANT}"),
])
def test_articles_are_measured_like_other_parts(html, want):
    assert main_text(html) == want


@pytest.mark.parametrize("html, want", [
    (f"<div class='content with-sidebar'><article>{ARTICLE}</article></div>", WANT),
    (f"<div class=no-comments>{ARTICLE}</div>", WANT),
    (f"<div id=sidebar>{ARTICLE}</div><p>Tiny.", f"{WANT} Tiny."),
    (f"<form><div class='main-nav'>Menu</div><div>{ARTICLE}</div></form>", WANT),
    (f"<p class=notice>Text{ARTICLE}", WANT),
    (f"<table><tr><td class=sidebar>Side<td>{ARTICLE}</table>", WANT),
    (f"<div><ul><li class=ad>Buy</ul>{ARTICLE}</div>", WANT),
])
def test_parts_beside_the_text_take_nothing_else_along(html, want):
    assert main_text(html) == want


@pytest.mark.parametrize("name", [
    "header", "site-header", "reader-comments", "user-comments", "post-comments", "comments-area", "ad-300x250", "google-ad", "related-links"])
def test_the_telling_word_of_a_name_counts(name):
    aside = f"<div class='{name}'><p>Nothing that a reader of the story came for, at some length.</p></div>"
    assert main_text(f"{aside}<div>{ARTICLE}</div>{aside}") == WANT


def test_an_article_keeps_its_own_header_and_links():
    links = "".join(f"<li><a href=/{k}>Source {k}</a></li>" for k in range(4))
    page = f"<article><div class='article-header'><h1>Head</h1></div>{ARTICLE}<ul>{links}</ul>{ARTICLE}</article>"
    assert main_text(page) == f"Head {WANT} Source 0 Source 1 Source 2 Source 3 {WANT}"


def test_short_passages_between_adverts_stay():
    advert = "<div class=ad><p>Buy this.</p></div>"
    assert main_text(f"<div>{ARTICLE}{advert}<p>Then.</p>{advert}<p>The end.</p></div><div>Imprint</div>") == f"{WANT} Then. The end."


def test_main_text_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>word</p>"), (1, "u", "<p>word</p>"), (None, None, None)], PAGES)
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "word", "word"]


def test_archive_round_trip(spark, scratch_dir):
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:uuid:0#7>\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n"
    long = "é\r\n\r\n" * 200
    bodies = ["", None, "short", "short", long, long, long + mark, mark * 3, "\r\n\r\n", "x" * 99, "x" * 99, "x" * 100, "x" * 100, "\ufeffbom" * 50, "y" * 3_000_000]
    ids = random.Random(1).sample(range(1000), len(bodies))
    pages = spark.createDataFrame([(i, "http://a/\r\nb" if k % 2 else None, b) for k, (i, b) in enumerate(zip(ids, bodies))], PAGES)
    path = os.path.join(scratch_dir, "warc")
    archive = write_archive(pages.repartition(3), path, compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # records then cross the splits
    try:
        got = {int(r.record_id): r for r in read_archive(spark, path, archive).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(got) == set(ids)
    first = defaultdict(list)
    for i, b in zip(ids, bodies):
        first[b or ""].append(i)
    for i, b in zip(ids, bodies):
        b = b or ""
        original = min(first[b])
        revisit = len(b.encode()) >= 100 and i != original
        r = got[i]
        assert (r.record_type, r.refers_to) == (("revisit", str(original)) if revisit else ("response", None))
        assert r.payload == (None if revisit else b) and r.digest == hashlib.sha256(b.encode()).hexdigest()


def test_archived_pages_without_id(spark, scratch_dir):
    rows = [(None, "u", "a" * 200), (5, "u", "a" * 200), (None, None, "b"), (7, "u", "c" * 300), (None, "u", "d" * 150), (None, "u", "d" * 150)]
    spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{scratch_dir}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in archived_pages(spark, scratch_dir).collect()]
    want = [(k, len(b), hashlib.sha256(b.encode()).hexdigest(), 5 if k is None and b[0] == "a" else None) for k, _, b in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_word_ids_equal_the_tokenizer(tokenizer):
    words, plain = WordIds(tokenizer), Tokenizer.from_file(tokenizer)
    r = random.Random(3)
    letters = "abcXYZéÀßİΣς日本½²١9. ,,.'’st\n\t\xa0\x1c\x85e\u0301<|>-ǅŉﬁ"
    texts = ["".join(r.choices(letters, k=60)) for _ in range(3000)] + ["a<|endoftext|>b", "I'M don't."]
    for t in texts:
        assert np.frombuffer(words.encode(t.encode()), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids, t


def test_packing_keeps_every_token(spark, tokenizer):
    r = random.Random(2)
    texts = [" ".join(r.choices(["alpha", "beta,", "Gamma."], k=int(r.lognormvariate(4, 1.5)))) for _ in range(300)] + [None, "", "", "x " * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs.repartition(3), tokenizer, end_id=2, window=256).collect()
    plain = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in rows:
        assert p.length * 4 == len(p.tokens) > 0
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for k, t in enumerate(texts):
        own = sorted(pieces[k], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist() and {p.doc_tokens for p in own} == {len(ids)}
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        total = sum(p.length for p in s)
        assert [p.offset for p in s] == np.cumsum([0] + [p.length for p in s[:-1]]).tolist()
        assert total <= 256 and total & (total - 1) == 0  # full or a power of two: no padding
    assert pack_documents(docs.limit(0), tokenizer, end_id=2).count() == 0


def test_placement_minimises_squared_counts():
    r, packer = random.Random(9), Packer(64, 0)
    for k in range(2000):
        n, before = r.randint(1, 63), packer.counts.copy()
        options = []
        for h in [0, *np.flatnonzero(before).tolist()]:
            if h + n <= 64:
                c = before.copy()
                c[h] -= h > 0
                c[h + n] += h + n < 64
                options.append(int((c ** 2).sum()))
        packer.add(k, b"\0\0\0\0" * n)
        assert int((packer.counts ** 2).sum()) == min(options)
