"""Repeated passages, word runs and ranked search against plain versions over made-up rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketspark.llm import ranked_search, repeated_text
from marketspark.llm.ranked_search import index_documents, search, terms_of
from marketspark.llm.repeated_text import remove_repeats
from marketspark.llm.word_runs import find_word_runs, word_runs

DOCS = "doc_id long, text string, n_words string, collapsed string"


def table(spark, texts, first=0):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(first + 3 * k, t, "x", "y") for k, t in enumerate(texts)], DOCS)


def passages(seed=1):
    """Made-up texts: shared passages in different places, a phrase everybody uses, near copies,
    texts that repeat themselves, and odd ones."""
    r = random.Random(seed)
    say = lambda n, of=4000: [f"w{r.randrange(of)}" for _ in range(n)]
    shared, phrase = [say(n) for n in (19, 20, 25, 60, 200)], say(23)
    texts = []
    for _ in range(120):
        words = say(r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            part = r.choice(shared)
            a = r.randrange(len(part))
            words += (part if r.random() < 0.6 else part[a:a + r.randint(1, 90)]) + say(r.randint(0, 9))
        texts.append(words + (phrase + say(r.randint(0, 5)) if r.random() < 0.7 else []))
    texts += [list(t) for t in texts[:9]] + [["x"] * 500, ["x"] * 90, (say(7) * 30)[:150], say(30) * 2, ["a", "b"] * 40]
    for t in texts[:20]:
        near = list(t)
        near[len(near) // 2:len(near) // 2 + 1] = ["other"]
        texts.append(near)
    return [r.choice([" ", "\n", " \t "]).join(t) for t in texts] + [None, "", "  \n", "ein\xa0wort é ｆ　g " * 30]


def without_repeats(texts, window=20):
    seen, out = set(), []
    for t in texts:
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            if w in seen:
                gone.update(range(k, k + window))
            seen.add(w)
        out.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("most_words", [1 << 16, 300])
def test_repeats_go_but_for_the_first(spark, monkeypatch, most_words):
    monkeypatch.setattr(repeated_text, "SHARD_WORDS", most_words)
    texts = passages()
    got = remove_repeats(table(spark, texts).repartition(7)).orderBy("doc_id").collect()
    want = without_repeats(texts)
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == want
    assert sum(w[1] for w in want) > 5000


def test_short_texts_that_repeat_themselves(spark):
    """Each made-up text has words of its own, so nothing but itself can show its repeats."""
    texts = [" ".join(f"t{n}p{period}w{k % period}" for k in range(n)) for n in range(19, 48) for period in range(1, 28)]
    got = remove_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == without_repeats(texts)


def test_the_smallest_id_is_an_id(spark):
    rows = [(-(1 << 63), "a b", "", ""), (1, "a b", "", "")]
    assert sorted(r.doc_id for r in remove_repeats(spark.createDataFrame(rows, DOCS)).collect()) == [-(1 << 63), 1]


def test_repeats_with_odd_ids_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(5, text, "", ""), (5, text, "", ""), (5, "other " + text, "", ""), (None, text, "", ""), (None, None, "", "")]
    got = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 30, 0), (5, 30, 30), (5, 30, 30), (5, 31, 30)]
    assert remove_repeats(table(spark, [])).collect() == []


def plain_runs(words, least=24, periods=3):
    found = {}
    for q in range(1, len(words) // periods + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(least, periods * q):
                found.setdefault((k, end + q - k), q)  # the smallest period comes first
            k = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_word_runs_equal_a_plain_search():
    r, runs = random.Random(4), 0
    for _ in range(1500):
        n, kinds = r.randint(0, 120), r.choice([1, 2, 3, 20])
        words = [b"%d" % r.randrange(kinds) for _ in range(n)]
        if n and r.random() < 0.6:
            a = r.randrange(n)
            p = 1 + r.randrange(max(1, (n - a) // 3))
            for k in range(a, min(n, a + r.randint(20, 120))):
                words[k] = words[a + (k - a) % p]
        want = plain_runs(words)
        runs += len(want)
        assert word_runs(words) == want
    assert runs > 300


def test_runs_collapse_to_their_first_period(spark):
    texts = ["start " + "go on and " * 10 + "end", "x " * 30000, "one  two", None, ""]
    got = find_word_runs(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.collapsed, [tuple(x) for x in r.runs]) for r in got] == [
        ("start go on and end", [(1, 30, 3)]), ("x", [(0, 30000, 1)]), ("one two", []), ("", []), ("", [])]
    assert find_word_runs(table(spark, [])).collect() == []


def plain_search(texts, queries, k=10):
    docs = {i: Counter(terms_of((t or "").encode())) for i, t in texts}
    docs = {i: d for i, d in docs.items() if d}
    total, spread = sum(sum(d.values()) for d in docs.values()), Counter(t for d in docs.values() for t in d)
    out = []
    for item, query in queries:
        scores = Counter()
        for t, n in Counter(terms_of((query or "").encode())).items():
            if t in spread:
                w = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * spread[t] + 1)))
                for i, d in docs.items():
                    m = 25 + 75 * sum(d.values()) * len(docs) // total
                    scores[i] += n * w * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m)) if d[t] else 0
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, shard_docs, queries_at_once", [(128, 1 << 14, 5000), (4, 50, 6)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, shard_docs, queries_at_once):
    for name, value in (("BLOCK", block), ("SHARD_DOCS", shard_docs), ("QUERIES", queries_at_once)):
        monkeypatch.setattr(ranked_search, name, value)
    r = random.Random(6)
    say = lambda n: " ".join(f"T{min(int(r.paretovariate(0.6)), 900)}" for _ in range(n))
    texts = [say(r.randint(1, 80)) for _ in range(400)]
    texts += texts[:40] + [None, "", "...", "東京 Ünï-cödé t1", "t2 " * 3000]
    queries = [(k, say(r.randint(1, 30))) for k in range(20)] + [(90, None), (91, "nowhere"), (92, "東京"), (93, "t1 t1 T1")]
    docs = table(spark, texts, 7)
    got = search(index_documents(docs.repartition(3)).checkpoint(), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search([(7 + 3 * k, t) for k, t in enumerate(texts)], queries)


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(index_documents(table(spark, [])), queries).collect() == []
    assert search(index_documents(table(spark, ["a b"])), queries.where(F.lit(False))).collect() == []
