"""The corpus pipeline end to end over made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"


def plain_text(r: random.Random, n: int = 300) -> str:
    return " ".join("".join(r.choices("bdfgklmnprst", k=5)) for _ in range(n)) + "."


def test_odd_rows_pass_every_stage(spark):
    r = random.Random(3)
    a, b, c, d, e = (plain_text(r) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, e), (4, None), (5, ""), (None, None), (6, plain_text(r, 60000))]
    rows = [(k, t, None, None, None, "mine", "own") for k, t in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = lambda found: sorted((f.doc_id or 0, f.text) for f in found)
    good, exact, near, mix, pack = (stage for _, stage in corpus_pipeline.STAGES)
    judged = good(spark, docs, "")
    assert texts(judged.collect()) == sorted((k or 0, t) for k, t, *_ in rows if t)
    single = exact(spark, judged, "")
    want = sorted([(0, c), (1, a), (2, b), (3, d), (3, e), (6, rows[-1][1])])
    assert texts(single.collect()) == want
    assert texts(near(spark, single, "").collect()) == want
    mixed = mix(spark, single, "").collect()
    assert set(texts(mixed)) <= set(want)
    assert {(f.kept, f.component_id) for f in mixed} == {("mine", "own")}
    assert {p.doc_id for p in pack(spark, docs, "").collect()} == {None, 1, 2, 3, 4, 5, 6}
    for stage in (exact, near, mix):  # null and empty texts too
        assert {f.doc_id for f in stage(spark, docs, "").collect()} <= {None, 1, 2, 3, 4, 5, 6}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_take_effect(spark, scratch_dir):
    r = random.Random(8)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "mer", "tis", "rod")]
    text = lambda: " ".join(r.choices(vocabulary, k=300)) + "."
    clean = [text() for _ in range(40)]
    texts = clean + clean[:10] + [t + " end." for t in clean[10:15]] + ["short", None, "#$% " * 100]
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("copies", F.lit("clash"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], scratch_dir))
        assert kept[-1].columns == docs.columns
    ids = [sorted(row.doc_id for row in k.collect()) for k in kept]
    assert ids[1] == list(range(55))
    assert ids[2] == list(range(10, 55))
    assert set(range(15, 50)) <= set(ids[3]) <= set(range(10, 55))
    assert set(ids[4]) <= set(ids[3]) and max(ids[4].count(i) for i in ids[4]) == 2
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {p.doc_id for p in pieces.select("doc_id").distinct().collect()} == set(ids[4])


def test_texts_in_scripts_without_spaces_stay(spark):
    r = random.Random(5)
    letters = {"zh": (0x4E00, 0x9FA5, "。"), "ja": (0x3041, 0x3096, "。"), "th": (0x0E01, 0x0E2E, " ")}
    text = lambda first, last, end: "".join("".join(chr(r.randint(first, last)) for _ in range(40)) + end for _ in range(30))
    rows = [(k, text(*letters[lang]), lang, "s", 0, "", "") for k, lang in enumerate(letters)] + [(9, "一二三。", "zh", "s", 0, "", "")]
    kept = corpus_pipeline.drop_poor_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(d.lang for d in kept.collect()) == ["ja", "th", "zh"]
