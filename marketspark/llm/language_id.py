"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over byte n-grams
tells the languages whose bit is set from the others. A text's language is that whose
codeword fits all the classifiers' answers best: each disagreement costs a logistic loss,
weighted by how well that bit's classifier parts the languages. A text whose best two
codewords fit nearly alike is flagged as ambiguous.

The classifiers learn from a bounded sample of labelled texts, drawn by hash for every
language alike; predictions read whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Texts of a language that the classifiers learn from, about.
SAMPLE = 2000
#: Characters whose n-grams are looked up at once.
BLOCK = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the text's letters in lower case, in blocks; words are
    parted by one space."""
    for k in range(0, len(text), BLOCK):
        letters = NOT_LETTERS.sub(" ", text[k:k + BLOCK].lower())
        b = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        yield (h ^ h >> np.uint32(15)) & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` is +1 or -1 by language and bit, ``weights`` by n-gram and bit, and
    ``trust`` by bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is ambiguous; ``und`` for a
        text without letters."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return "und", 0.0, True
        total, n = np.zeros(self.codes.shape[1]), 0
        for g in grams(text):
            total += self.weights[g].sum(axis=0)
            n += len(g)
        fit = self.codes * (total / np.sqrt(n))
        loss = np.logaddexp(0, -fit) @ self.trust
        odds = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score < 0.6


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: all ways to part up to five of them
    in two, else random ones, several times as many as needed to tell them apart."""
    if n <= 5:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
    else:
        drawn = np.random.default_rng(seed).choice([1, -1], (15 * int(np.ceil(np.log2(n))), n))
        columns = [c for c in drawn if abs(c.sum()) < n]
    return np.array(columns or [[1] * n]).T


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Classifiers from the labelled rows of ``docs``; null labels and texts are left out.

    About ``sample`` texts a language are read, chosen by a hash of the id. What reaches
    the caller is a count per n-gram, language and task of a fixed number of tasks.
    """
    labelled = docs.where(docs[lang].isNotNull() & docs[text].isNotNull()).select(
        docs[lang].alias("lang"), docs[text].alias("text"), F.xxhash64(docs[id]).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        below = min(1.0, sample / size) * 2.0**64 - 2.0**63
        chosen = chosen | ((F.col("lang") == name) & (F.col("draw").cast("double") <= below))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(name, np.zeros(BUCKETS))
                for g in grams(text):
                    own += np.bincount(g, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(counts, pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})

    parts = labelled.where(chosen).select("lang", "text").repartition(8).mapInArrow(count, "lang string, counts binary").collect()
    languages = sorted(sizes)
    counts = np.full((len(languages), BUCKETS), 0.5)
    for r in parts:
        counts[languages.index(r["lang"])] += np.frombuffer(r["counts"])
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    mean = lambda mark: np.stack([
        shares[c == mark].mean(axis=0) if (c == mark).any() else np.full(BUCKETS, 1 / BUCKETS) for c in codes.T])
    weights = np.log(mean(1) / mean(-1)).T
    parted = (codes * (shares @ weights)).min(axis=0).clip(1e-6) if languages else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights.astype(np.float32), parted / parted.sum() * 4)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` and ``ambiguous``; columns
    of these names are replaced. Null texts and texts without letters are ``und``."""
    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score", "ambiguous")]
    rows = docs.select(*[docs[c] for c in rest], docs[text])
    made = "lang_pred string, score double, ambiguous boolean"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + [made])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(len(rest))]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*rest, "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(predict, schema)


def held_out(id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by its id's CRC-32."""
    return F.crc32(id.cast("string")) % folds == 0
