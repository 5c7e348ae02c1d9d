"""Toxicity scores from a weighted lexicon that is matched by Aho-Corasick on folded text.

Folding undoes common disguises: letters of other alphabets that look Latin, digits and signs written for letters,
full-width forms, invisible characters. The lexicon is learned: its terms are word beginnings that labelled toxic
texts have far more often than clean ones. A text's score is a logistic function of the summed weight of its
terms, divided by its length, and of their number. Exception phrases hide the terms inside them.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs written for letters; they count as letters only next to one.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l"}
#: Phrases in which a harsh word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "loser bracket")

_LOOKS = str.maketrans(HOMOGLYPHS | {c: None for c in "­​‌‍⁠﻿"})
_SIGNS = re.escape("".join(SUBSTITUTES))
_DISGUISED = re.compile(rf"(?<=[^\W\d_])[{_SIGNS}]+(?=[^\W\d_])|(?<![\w{_SIGNS}])[{_SIGNS}](?=[^\W\d_][\w{_SIGNS}])")
_BREAKS = re.compile(r"[\W\d_]+")
_SUBSTITUTE = str.maketrans(SUBSTITUTES)
PREFIXES = range(4, 10)


def fold(text: str) -> str:
    """Lower-case words, one blank around each, with disguises undone."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOOKS)
    text = _DISGUISED.sub(lambda m: m[0].translate(_SUBSTITUTE), text)
    return f" {_BREAKS.sub(' ', text).strip()} "


@dataclass
class Lexicon:
    """Terms (a blank and a word's beginning) with weights, and the logistic function that makes a score of them."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, ...] = (-4.0, 40.0, 1.0)
    _matcher: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_matcher": None}

    def features(self, text: str | None) -> tuple[float, float]:
        """(weight per word, logarithm of 1 + number of matched words)."""
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._matcher.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._matcher.add_word(fold(phrase), (len(fold(phrase)), None))
            self._matcher.make_automaton()
        folded = fold(text or "")
        best: dict[int, float] = {}
        hidden: list[tuple[int, int]] = []
        if len(self._matcher):
            for end, (length, weight) in self._matcher.iter(folded):
                start = end - length + 1
                if weight is None:
                    hidden.append((start, end))
                else:
                    best[start] = max(best.get(start, 0.0), weight)
        for low, high in hidden:
            for start in range(low, high):
                best.pop(start, None)
        words = max(folded.count(" ") - 1, 1)
        return sum(best.values()) / words, math.log1p(len(best))

    def score(self, texts: pd.Series) -> pd.Series:
        found = np.array([self.features(t) for t in texts], dtype=np.float64).reshape(-1, 2)
        bias, density, count = self.coefficients
        return pd.Series(1 / (1 + np.exp(-np.clip(bias + density * found[:, 0] + count * found[:, 1], -30, 30))))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.text, batch.toxic):
            words = set(fold(text or "").split())
            counts[int(toxic)].update({" " + w[:k] for w in words for k in PREFIXES if len(w) >= k} | {f" {w} " for w in words})
    rows = [(term, counts[1][term], counts[0][term]) for term in counts[1]]
    rows += [(term, 0, n) for term, n in counts[0].items() if term not in counts[1] and n > 1]
    yield pd.DataFrame(rows, columns=["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame, sample: int = 8000, terms: int = 500, evidence: float = 3.0, least: int = 5,
                  exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Fit a lexicon on (text, toxic) rows.

    At most ``sample`` rows are used, whatever the size of ``labelled``: those with the smallest hashes of the columns
    besides text and label, such as an id, so copies of one text are drawn one by one. Without such columns the whole
    row is hashed. A term needs ``least`` toxic texts and log odds of ``evidence``; the ``terms`` best are kept. Rows
    with a null label are left out; a null text counts as empty. Without toxic or without clean rows the lexicon is
    empty and every score is low.
    """
    keys = [c for c in labelled.columns if c not in ("text", "toxic")] or labelled.columns
    rows = labelled.where(F.col("toxic").isNotNull()).select(F.xxhash64(*keys).alias("_draw"), "text", "toxic")
    last = rows.select("_draw").orderBy("_draw").limit(sample).agg(F.max("_draw")).first()[0]
    drawn = rows.where(F.col("_draw") <= F.lit(last)).select("text", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.persist()
    sizes = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        drawn.unpersist()
        return Lexicon({}, exceptions)
    counted = drawn.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1.0) * (good + 1.0) / (F.col("clean") + 0.5))
    best = counted.where(F.col("toxic") >= least).withColumn("odds", odds).where(F.col("odds") >= evidence)
    ranked = best.orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "term").limit(terms).collect()
    lexicon = Lexicon({r.term: r.odds for r in ranked}, exceptions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.features(t) for t in batch.text]
            yield pd.DataFrame({"density": [f[0] for f in found], "hits": [f[1] for f in found], "toxic": batch.toxic.to_numpy()})

    seen = drawn.mapInPandas(measure, "density double, hits double, toxic int").toPandas()
    drawn.unpersist()
    seen = seen.sort_values(["density", "hits", "toxic"])
    lexicon.coefficients = _fit(seen[["density", "hits"]].to_numpy(), seen.toxic.to_numpy())
    return lexicon


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (labels - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 that depends on the text alone. Null texts are scored as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return lexicon.score(texts)

    return docs.withColumn(score_column, score(F.col(text_column)))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, text, toxic) of the labelled documents, without the fifth that is held out for tests (by crc32 of the id)."""
    known = labels.where(~held_out("doc_id")).select(F.col("doc_id").alias("_id"), "toxic")
    return docs.join(known, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")


def held_out(id_column: str):
    """Whether a document's labels are kept for tests."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))
