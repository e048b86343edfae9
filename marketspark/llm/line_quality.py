"""Line-first document cleaning.

Each line is judged on its own: a menu (short labels parted by separators), symbol noise
(punctuation crowding out letters), a short fragment without closing punctuation, or a
known boilerplate phrase. Where a script doesn't part words by spaces, two letters count
as a word. Failing lines are removed, and a document that loses too much
of its text is rejected. A document with too few words, or made mostly of repeated word
windows, is rejected whatever its lines say.

Everything is an expression over the row, so the work is one scan without a shuffle.
Null text counts as empty: all counts are zero and the document is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import let, words_of

SYMBOLS = r"[#*$%&|<>]"
MENU = r"^(?:[^|»›•]*+[|»›•]){3}"
#: Angle marks around a quotation, in any of their directions; they part no labels.
QUOTED = r"«([^«»]*+)»|»([^«»]*+)«|‹([^‹›]*+)›|›([^‹›]*+)‹|(?<!\w)»(?=[^\s»])([^«»]*+)(?<=[^\s»])»(?!\w)"
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
#: Between separators, what is no label: more than five words, or a sentence of three or more.
PROSE = (
    r"(?<![^\s|»›•])(?:[^\s|»›•]++\s++){2}(?:(?:[^\s|»›•]++\s++){3}[^\s|»›•]|(?:[^\s|»›•]++\s++){0,2}?[^\s|»›•]++(?<=[.!?…][\"'”’)]?))"
    rf"|(?:[{UNSPACED}][^{UNSPACED}|»›•]*+){{11}}|(?:[{UNSPACED}][^{UNSPACED}|»›•]*+){{5}}(?<=[。！？｡។။][」』”’）]?)")
NOISE = r"[#*$%&|<>!^~=_{}\\]"
CLOSED = r"[.!?…:;\"'”’“»«›‹)\]。．｡！？：；」』｣）】》〉؟۔؛।॥։።၊။។៕།]\s*$"
#: Phrases of notices and page furniture; they fail a line of at most ``SHORT`` characters.
SHORT = 200
BOILERPLATE = [
    "all rights reserved", "accept cookies", "accept all cookies", "we use cookies",
    "enable javascript", "click here", "sign up for", "subscribe to our", "terms of use",
    "terms of service", "privacy policy", "skip to content", "skip to main content",
]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda e, i: F.coalesce(F.get(s, i)["h"] == e["h"], F.lit(False))
            return F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1))

        starts = F.sort_array(F.transform(let(placed, repeats), lambda e: e["i"]))
        return let(starts, lambda q: F.aggregate(
            F.transform(q, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(q, i + 1) - p, F.lit(size)))),
            F.lit(0), lambda a, x: a + x))

    def count(w: Column) -> Column:
        heads = F.slice(w, F.lit(1), F.size(w) - (size - 1))
        hashes = F.transform(heads, lambda x, i: F.xxhash64(x, *[w[i + k] for k in range(1, size)]))
        return let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))

    return let(words, lambda w: F.when(F.size(w) > size, count(w)).otherwise(F.lit(0)))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text; blank lines pass."""
    labels = lambda x: x.rlike(MENU) & ~x.rlike(PROSE)
    menu = reduce(or_, [F.contains(line, F.lit(c)) for c in "|»›•"]) & line.rlike(MENU) & let(
        F.regexp_replace(line, QUOTED, "$1$2$3$4$5"), labels)
    noise = F.regexp_count(line, F.lit(NOISE)) * 10 > F.length(line)
    fragment = ~line.rlike(r"\S\s+\S+\s+\S") & ~line.rlike(CLOSED) & ~line.rlike(
        rf"(?:[{UNSPACED}][^{UNSPACED}]*+){{5}}")
    known = (F.length(line) <= SHORT) & let(F.lower(line), lambda x: reduce(or_, [F.contains(x, F.lit(p)) for p in BOILERPLATE]))
    return (F.trim(line) == "") | ~(menu | noise | fragment | known)


def judge_documents(
    docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
    min_kept_percent: int = 60, by_script: bool = False,
) -> DataFrame:
    """``docs`` with counts, the cleaned text and the verdict of each document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``clean_text`` and ``kept``; input columns of these names are
    replaced. Lines are parted by line feeds. Repeated rows are judged alike. ``n_words`` counts
    what spaces part; with ``by_script`` two letters of a script without spaces also count as a
    word towards ``min_words``, so that texts in any language can pass.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    lines = F.split(whole, "\n")
    worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(whole), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    out = docs.withColumns({
        "n_words": counts,
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(F.filter(lines, line_passes), "\n"),
    })
    out = out.withColumns({n: F.col(f"n_words.{n}") for n in ("word_chars", "n_repeat_words", "n_words")})
    unspaced = F.floor(F.regexp_count(whole, F.lit(f"[{UNSPACED}]")) / 2) if by_script else F.lit(0)
    failed = (F.col("n_words") + unspaced < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    enough = F.length("clean_text") * 100 >= F.length(whole) * min_kept_percent
    return out.withColumns({"base_failed": failed, "kept": ~failed & enough})
