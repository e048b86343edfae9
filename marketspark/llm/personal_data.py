"""Personal data: patterns, and terms that give a person away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern; each
value is a protected entity. Words can reveal an entity even where its value is removed: a
name that the corpus uses almost only beside one address stands for that address. So the
corpus is asked how strongly each word in the same sentence as an entity reveals it:

- evidence: the number of documents in which word and entity meet,
- disclosure: the share of the documents with the word in which it meets the entity,
- information: how many of the bits that tell the entity from all others the word gives
  away, as a share, so that frequent entities are protected like rare ones.

Exact copies of a document count once. Words above all three thresholds are removed
wherever they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LETTERS = re.compile(r"[^\W\d_]{2,}")
#: What ends a sentence, and the characters on either side of an entity after which it ends
#: at the latest: lists without sentences would else pair every word with every entity.
SENTENCE_END = re.compile(r"[.!?…]+[\"'”’»)]*\s+(?=[^\W\d_])(?![a-zß-ÿ])|[。！？\r\n]")
REACH = 400
#: Bits of the table that tells which words are worth looking up.
TABLE_BITS = 22

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` so that no text takes quadratic time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> list[Span]:
    """Pattern matches as (kind, start, end) in code points, by kind, then start."""
    spans = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def apart_from(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether the text between two places touches none of ``spans``."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def apart(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # spans that start before the place ends
        return not before or ends[before - 1] <= start

    return apart


def surroundings(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    """(entity, word), the entity as hash, for the words in the same sentence as each span;
    once for each text."""
    outside = apart_from(spans)
    met = set()
    for kind, start, end in spans:
        low, high = max(0, start - REACH), min(len(text), end + REACH)
        while 0 < low < start and text[low - 1].isalpha():  # no pieces of words
            low += 1
        while end < high < len(text) and text[high].isalpha():
            high -= 1
        for m in SENTENCE_END.finditer(text, low, start):
            low = m.end()
        if m := SENTENCE_END.search(text, end, high):
            high = m.start()
        entity = signed(f"{kind} {text[start:end].lower()}")
        met.update((entity, m[0].lower()) for a, b in ((low, start), (end, high)) for m in LETTERS.finditer(text, a, b) if outside(*m.span()))
    yield from met


def signed(text: str) -> int:
    """As Spark's xxhash64 of a string."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace"), seed=42), "big", signed=True)


SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``id``, ``copy`` (equal for equal texts), ``spans`` and ``beside`` for rows of ``id``
    and ``text``."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    word = pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.string())]))
    names = lambda kind: [f.name for f in kind.value_type]
    rows = lambda found, kind: pa.array([[dict(zip(names(kind), x)) for x in xs] for xs in found], kind)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans = [find_spans(t) for t in texts]
            beside = [list(surroundings(t, s)) if s else [] for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(signed, texts), pa.int64()), rows(spans, span), rows(beside, word)], names=["id", "copy", "spans", "beside"])

    return docs.select("id", "text").mapInArrow(
        find, f"id {docs.schema['id'].dataType.simpleString()}, copy bigint, spans {SPAN_TYPE}, beside array<struct<entity:bigint,word:string>>")


def word_places(docs: DataFrame, words: DataFrame) -> DataFrame | None:
    """``id``, ``copy``, ``word``, ``start``, ``end`` wherever ``docs`` has one of ``words``; a few
    other words may slip in. None if there are no words.

    What reaches the tasks is a bit table of fixed size, whatever the number of words.
    """
    place = F.pmod(F.xxhash64("word"), F.lit(1 << TABLE_BITS))
    marks = words.select((place / 8).cast("int").alias("byte"), F.expr("shiftleft(1, cast(pmod(xxhash64(word), 8) as int))").alias("bit"))
    marked = marks.groupBy("byte").agg(F.bit_or("bit").alias("bits")).collect()
    if not marked:
        return None
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for r in marked:
        table[r["byte"]] = r["bits"]
    table = table.tobytes()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for id, text in zip(batch.column(0), batch.column(1).to_pylist()):
                copy = signed(text or "")
                for m in LETTERS.finditer(text or ""):
                    h = signed(m[0].lower()) % (1 << TABLE_BITS)
                    if table[h >> 3] >> (h & 7) & 1:
                        found.append((id.as_py(), copy, m[0].lower(), *m.span()))
            columns = list(zip(*found)) or [[]] * 5
            kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "copy", "word", "start", "end"])

    return docs.select("id", "text").mapInArrow(
        find, f"id {docs.schema['id'].dataType.simpleString()}, copy bigint, word string, start bigint, end bigint")


def add_terms(found: DataFrame) -> DataFrame:
    """``id`` and ``spans`` with the ``terms`` that touch none of them added."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = batch.column(1).to_pylist()
            for k, terms in enumerate(batch.column(2).to_pylist()):
                if terms:
                    apart = apart_from([tuple(s.values()) for s in merged[k]])
                    merged[k] += [t for t in terms if apart(t["start"], t["end"])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, batch.column(1).type)], names=["id", "spans"])

    return found.select("id", "spans", "terms").mapInArrow(add, f"id {found.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")


def personal_spans(
    docs: DataFrame, text: str = "text", id: str = "doc_id", evidence: int = 3, disclosure: float = 0.5, information: float = 0.75,
) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points; pattern matches by kind,
    then revealing terms, each by start) for every document.

    Null text counts as empty. Repeated rows get the same spans; different texts that share an
    id, or have none, each get their own. Needs a checkpoint folder.
    """
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    found = pattern_spans(rows).checkpoint()
    beside = found.select("copy", F.inline("beside"))
    met = beside.groupBy("entity", "word").agg(F.count_distinct("copy").alias("together")).where(F.col("together") >= evidence)
    # A word beside many other entities can't reach the disclosure, however rare it is
    # elsewhere: so common words are never looked up in the texts.
    elsewhere = beside.groupBy("word").agg(F.count_distinct("copy").alias("with_any"))
    met = met.join(elsewhere, "word").where(F.col("together") >= disclosure * F.col("with_any")).checkpoint()
    places = word_places(rows, met.select("word").distinct())
    if places is None:
        return found.select(F.col("id").alias(id), "spans")
    places = places.checkpoint()
    n = found.select(F.count_distinct("copy")).first()[0]
    held = found.select("copy", F.explode(F.array_distinct("beside.entity")).alias("entity")).groupBy("entity").agg(F.count_distinct("copy").alias("with_entity"))
    spread = places.groupBy("word").agg(F.count_distinct("copy").alias("with_word"))
    share = F.least(F.lit(1.0), F.col("together") / F.col("with_word"))
    most = F.log2(n / F.col("with_entity"))
    given = F.log2(share) + most
    revealing = met.join(spread, "word").join(held, "entity").where(
        (share >= disclosure) & (given > 0) & (given >= information * most)).select("word").distinct()
    terms = places.join(revealing, "word").groupBy(F.col("id").alias("of"), F.col("copy").alias("of_copy")).agg(F.sort_array(F.collect_set(F.struct(
        F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    own = F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy"))
    return add_terms(found.join(terms, own, "left")).select(F.col("id").alias(id), "spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the
    first stands."""
    ordered = F.array_sort(spans, lambda a, b: (a["start"] - b["start"]).cast("int"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    part = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    step = lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(
        F.concat(s["out"], part(s["at"], x["start"]), F.lit("["), x["kind"], F.lit("]")).alias("out"), x["end"].alias("at")))
    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], part(s["at"], F.length(text).cast("long"))))
