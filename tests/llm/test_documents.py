"""Operators on documents against plain versions over small rows, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketspark.llm.components import components
from marketspark.llm.exact_copies import drop_exact_copies, mark_exact_copies
from marketspark.llm.language_id import held_out, learn_languages, predict_languages
from marketspark.llm.line_quality import judge_documents
from marketspark.llm.personal_data import find_spans, personal_spans, redact, surroundings
from marketspark.llm.simhash_copies import near_copies
from marketspark.llm.source_mix import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts(n: int = 60, seed: int = 3) -> list[str | None]:
    """Made-up texts with copies, near copies, repeated words and lines, and odd ones."""
    r = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(1, 400))) for _ in range(n)]
    texts += [t + " end" for t in texts[:20]] + texts[:15]
    texts += [None, "", " \t\n", None, "a b", "A b", "one\ntwo words\none\n\n \none", "x y z " * 40, "é" * 3000, "a\x00b\x1cc\xa0d", "x " * 30000]
    return texts


def table(spark, texts):
    rows = [(k * 3 % 1009, t, "en", f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark):
    docs = table(spark, made_texts()).withColumns({"kept": F.lit(1), "maybe": F.lit(2), "key": F.lit("k")})
    groups = defaultdict(list)
    for d in docs.collect():
        groups[d.text or ""].append(d.doc_id)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = mark_exact_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(want)
    assert mark_exact_copies(docs.limit(0)).count() == 0
    single = drop_exact_copies(docs.union(docs))
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == sorted(max(g) for g in groups.values())


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    docs = table(spark, made_texts())
    rows = docs.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == root:
            break
        root = new
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_copies(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert near_copies(docs.limit(0)).count() == 0


def test_crowded_fingerprints_keep_their_links(spark):
    from marketspark.llm.simhash_copies import near_links

    r = random.Random(5)
    prints = {r.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:20]:  # chains and crowds around some
        for _ in range(30):
            p ^= 1 << r.randrange(64) | 1 << r.randrange(64)
            prints.add(p)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    edges = near_links(spark.createDataFrame([(p,) for p in signed], "f long"))
    found = {r.node: r.root for r in components(edges).collect()}
    root = {p: p for p in signed}
    near = {p: [q for q in signed if ((p ^ q) % 2**64).bit_count() <= 2] for p in signed}
    while (new := {p: min(root[q] for q in near[p]) for p in signed}) != root:
        root = new
    assert {p: found.get(p, p) for p in signed} == root


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id + 1 AS a", "id AS b").union(spark.createDataFrame([(500, 400)], "a long, b long"))
    assert {(r.node, r.root) for r in components(edges).collect()} == {(k, 0) for k in range(1, 201)} | {(500, 400)}


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_line_quality(spark):
    good = "The market closed higher today after a calm session, and traders went home early.\n"
    texts = made_texts() + [
        " ".join(f"plain{k}" for k in range(80)) + ".",
        "\n".join(f"home{k} | news{k} | about{k} | contact{k} | shop{k} | help{k}" for k in range(20)),
        good + "We use cookies.\n" + " ".join(f"plain{k}" for k in range(80)) + ".",
        "a b c " * 30, "#$% w*& <x> |"]
    docs = table(spark, texts).withColumn("n_words", F.lit("clash"))
    got = judge_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    by = {r.text: r for r in got}
    assert by[texts[-5]].kept and not by[texts[-4]].kept and by[texts[-3]].kept
    assert "cookies" not in by[texts[-3]].clean_text


def test_lines_of_text_are_no_menus(spark):
    # Made-up lines.
    text = [
        "Il a dit « oui », puis « non », et enfin « peut-être » avant de partir.",
        "Sie rief »Halt!«, dann »Nein!« und zuletzt »Na gut«, bevor sie ging.",
        "Hän sanoi »kyllä», sitten »ei» ja lopuksi »ehkä» ennen kuin lähti.",
        "We packed bread for the long way | some water | a map | and a lamp.",
        "今天市场收盘走高，交易员们早早回家了。", "今日は市場が静かに終わり", "天気がいい。", "ตลาดปิดสูงขึ้นในวันนี้",
        "「は」｜「が」", "क्या हुआ।", "Er sagte: „Ja“",
        "今天市场收盘走高，交易员们早早回家了 | 明天还会继续上涨吗 | 后天 | 昨天",
    ]
    menus = [
        "Home » News » Sport » Football", "»Home »News »Sport", "Home | About us | Terms and conditions | Help.", "• One • Two • Three",
        "首页 | 新闻 | 体育 | 关于我们", "首页 关于", "« Back | News | Sport | Help | Next »", "Read more",
    ]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(text + menus)], "doc_id long, text string")
    assert {r.text: bool(r.clean_text) for r in judge_documents(docs).collect()} == {x: x in text for x in text + menus}


def test_mix_reaches_targets(spark):
    r = random.Random(1)
    rows = [(k, None, None, ["a", "b", None, "c", "d"][k % 5] if k % 3 else "a", int(r.lognormvariate(5, 1))) for k in range(3000)]
    docs = spark.createDataFrame(rows + [(9001, None, None, "tiny", 3), (9002, None, None, "zero", 0)], SCHEMA)
    got = mix_sources(docs, F.col("n_chars"), [3, 1, 2], budget_share=1.5).collect()
    assert len(got) == 3002 and {g.copies for g in got} <= {0, 1, 2}
    size, taken = Counter(), Counter()
    for g in got:
        size[g.source] += g.size
        taken[g.source] += g.size * g.copies
    weights = dict(zip(sorted((s for s in size if s is not None)) + [None], [3, 1, 2] * 9))
    capped, target = set(), {}
    while True:  # share out, cap, and share the excess again
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 2.0 * size[s] if s in capped else left * w / open_weight for s, w in weights.items()}
        over = {s for s in target if target[s] > 2 * size[s]}
        if not over:
            break
        capped |= over
    for g in got:
        assert abs(g.target - target[g.source]) < 1e-3 and g.source_size == size[g.source]
    for s in size:
        assert abs(taken[s] - target[s]) <= max(3, 0.01 * target[s])
    again = mix_sources(docs, F.col("n_chars"), [3, 1, 2], budget_share=1.5).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0), F.col("n_chars"), [3, 1, 2]).count() == 0


def test_mix_spreads_rows_without_ids_and_serves_small_sources(spark):
    rows = [(None, None, None, "many", 100 + k % 3) for k in range(3000)]
    rows += [(k, None, None, "few", 50 + 7 * k) for k in range(60)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), F.col("n_chars"), [3, 5], budget_share=0.9).collect()
    assert Counter((g.doc_id, g.size) for g in got) == Counter((r[0], r[4]) for r in rows)
    for name in ("many", "few"):
        own = [g for g in got if g.source == name]
        assert abs(sum(g.size * g.copies for g in own) - own[0].target) <= 50, name


def plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_patterns_equal_plain_expressions():
    r = random.Random(2)
    pieces = ["a", "b.c", "@", ".", "1", "22", "300", "-", " ", "+4", "(", ")", "é", "%", "4111111111111111", "0", "x@y.z", "1.2.3.4", "+1 234 567 89", "\n"]
    for _ in range(20000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        assert find_spans(text) == plain_spans(text), text


def test_long_contact_lists_have_no_address_pieces_as_words():
    # Made-up addresses.
    text = "".join(f"x{k}@acme.com, Quill, y{k}@acme.com\n" for k in range(100))
    assert {found[-1] for found in surroundings(text, find_spans(text))} == {"quill"}


def test_terms_that_reveal_a_person(spark):
    # Made-up people and addresses.
    r = random.Random(4)
    word = lambda: f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.choice('klmnp')}{r.choice('aeiou')}s"
    filler = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{filler(9)} Zebulon at zeb@example.org {filler(9)}" for _ in range(6)]
    texts += [f"{filler(10)} at {filler(10)}" for _ in range(600)] + [f"{filler(5)} Zebulon {filler(5)}", None, ""]
    docs = table(spark, texts)
    got = personal_spans(docs).join(docs.select("doc_id", "text"), "doc_id").withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    assert len(got) == len(texts)
    for g in got:
        named = {g.text[s.start:s.end] for s in g.spans}
        assert named == ({"Zebulon", "zeb@example.org"} if "@" in (g.text or "") else {"Zebulon"} if "Zebulon" in (g.text or "") else set())
        assert "Zebulon" not in (g.clean or "") and "@" not in (g.clean or "")


def test_terms_are_found_beside_many_addresses_and_without_ids(spark):
    # Made-up addresses and names; no text has an id.
    lists = ["".join(f"Zebulon, Quill{n} zeb@example.org, u{n}x{k}@acme.com\n" for k in range(20 * n)) for n in range(1, 8)]
    docs = spark.createDataFrame([(None, t) for t in lists + ["nothing to see", None]], "doc_id long, text string")
    got = [r.spans for r in personal_spans(docs).collect()]
    named = Counter()
    for text in lists:
        places = [(m.start(), m.end()) for m in re.finditer("Zebulon", text)]
        named[tuple(places)] += 1
        assert any(places == [(s.start, s.end) for s in spans if s.kind == "term" and text[s.start:s.end] == "Zebulon"]
                   and len(spans) >= 3 * len(places) for spans in got)
    assert len(got) == 9 and sum(not spans for spans in got) == 2


def test_names_in_a_repeated_signature(spark):
    # Made-up people and addresses; every text ends with the same line, or names a frequent entity.
    r = random.Random(5)
    filler = lambda n: " ".join("".join(r.choices("bdfgklmnprst", k=6)) for _ in range(n)) + ".\n"
    signature = "Zebulon, whom you can always reach at our office or by writing to zeb@example.org"
    common = "at our office or by writing to whom you can always reach"
    texts = [filler(20) + signature for _ in range(40)] + [filler(20) + common for _ in range(100)]
    texts += ["Quentin writes from q@example.org"] * 9  # copies of one text are no evidence
    docs = table(spark, texts)
    named = {r.text[s.start:s.end] for r in personal_spans(docs).join(docs.select("doc_id", "text"), "doc_id").collect() for s in r.spans}
    assert named == {"Zebulon", "zeb@example.org", "q@example.org"}


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each prefers its own syllables.
    r = random.Random(6)
    parts = {f"l{k}": r.sample([a + b for a in "bcdfghklmnprstvz" for b in "aeiouäé"], 25) for k in range(7)}
    rows = []
    for k in range(700):
        lang = f"l{k % 7}"
        text = " ".join("".join(r.choices(parts[lang], k=r.randint(1, 4))) for _ in range(40))
        rows.append((k, text, lang if k % 11 else None, None, k % 7))
    rows += [(1000, None, "l1", None, None), (1001, "12 ?! _", "l1", None, None), (1002, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))
    found = predict_languages(docs, learn_languages(docs.where(~held_out(F.col("doc_id"))))).collect()
    assert len(found) == len(rows)
    assert np.mean([f.lang_pred == f"l{f.n_chars}" for f in found if f.n_chars is not None]) > 0.97
    assert {f.lang_pred for f in found if f.doc_id >= 1000} == {"und"} and all(0 <= f.score <= 1 for f in found)
