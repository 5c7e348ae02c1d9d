"""Secrets in texts: credential assignments, access keys, long hex strings, and hard-to-guess passwords.

Patterns find the first three kinds. A value that follows a credential word but fits no pattern is judged by how
many guesses an attacker would need: dynamic programming finds the cheapest way to build the value from common
words, dates, repeats, keyboard walks and brute-force pieces, and only costly values are reported. The words are
those of the corpus itself, ranked by how often they occur.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.divergence import term_stripes
from parcelwise.session import durable

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
_CREDENTIAL = r"""(?:password|passwd|pwd|passphrase|secret|token|api_?key)["']?(?:\x20*[:=]\x20*|\x20is\x20)["']?"""
#: A credential word and a sign or "is", before a value.
CONTEXT = re.compile(_CREDENTIAL + r"""(?=[^\s"'])""", re.ASCII | re.IGNORECASE)
#: The next assignment in a URL or connection string, with the separator before it and the whole name.
NEXT = re.compile(r"[;&,|?][\w.-]*" + _CREDENTIAL, re.ASCII | re.IGNORECASE)
VALUE = re.compile(r"""[^\s"']*""", re.ASCII)

#: Common passwords and their parts, most frequent first: a word's place is the guesses it costs.
COMMON_WORDS = (
    "password", "pass", "admin", "qwerty", "welcome", "letmein", "login", "love", "dragon", "monkey", "master", "secret",
    "hello", "summer", "winter", "spring", "autumn", "sunshine", "princess", "football", "baseball", "shadow", "superman",
    "batman", "michael", "jordan", "charlie", "iloveyou", "trustno", "test", "user", "root", "guest", "default", "changeme",
    "example", "sample", "demo", "temp", "token", "value", "string", "none", "null", "true", "false", "your", "here",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LEET = str.maketrans("013457@$!", "oieastasi")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
#: Letters of the longest word that is looked up.
LONGEST = 20
_NEXT = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])} | {b + a for row in KEY_ROWS for a, b in zip(row, row[1:])}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _run_ends(value: str, joined: Callable[[str], bool]) -> list[int]:
    """Per character, where the longest run from there ends in which every two neighbours are ``joined``."""
    ends = list(range(1, len(value) + 1))
    for i in range(len(value) - 2, -1, -1):
        if joined(value[i:i + 2]):
            ends[i] = ends[i + 1]
    return ends


def word_costs(words: Iterable[str] = ()) -> dict[str, float]:
    """log10 of the guesses for each word: common passwords first, then ``words``, most frequent first."""
    return {word: math.log10(rank + 1) for rank, word in enumerate(dict.fromkeys((*COMMON_WORDS, *words)), 1)}


_COMMON = word_costs()


def corpus_words(docs: DataFrame, top: int = 100_000, text_column: str = "text") -> list[str]:
    """Up to ``top`` words of 3 to 20 letters that at least three documents hold, most frequent first.

    Words that are as frequent as each other are taken together or not at all, with counts above 1,024 rounded to ten
    bits. Only this histogram and the chosen words reach the Spark driver.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.lit("").alias("lang"), F.lit("").alias("source"))
    counted = term_stripes(texts).select("term", F.col("stripe")[0]["n"].alias("n")).where(F.char_length("term").between(3, LONGEST))
    low_bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") + 1)) - 10).cast("int")
    counted = durable(counted.withColumn("low", low_bits).selectExpr("term", "n", "(n div shiftleft(1L, low)) * shiftleft(1L, low) AS step"))
    room, least = top, None
    for step, words in sorted(counted.groupBy("step").count().collect(), reverse=True):
        if words > room:
            break
        room, least = room - words, step
    chosen = counted.where(F.col("step") >= least).collect() if least is not None else []
    return [r.term for r in sorted(chosen, key=lambda r: (-r.n, r.term))]


def guess_cost(value: str, costs: dict[str, float] = _COMMON) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs, with words from ``costs``; 0 for an empty value.

    The time grows with the value's length alone, so long values are costed whole.
    """
    lower = value.translate(_LOWER)
    plain = lower.translate(LEET)
    alphabet = sum(n for n, found in ((10, re.search(r"\d", value)), (26, re.search("[a-z]", value)), (26, re.search("[A-Z]", value)),
                                      (33, re.search(r"[^0-9A-Za-z]", value))) if found)
    best = [0.0] + [math.inf] * len(value)
    piece = math.log10(3)
    repeats, walks = _run_ends(value, lambda pair: pair[0] == pair[1]), _run_ends(lower, _NEXT.__contains__)
    for start in range(len(value)):
        base = best[start] + (piece if start else 0.0)
        best[start + 1] = min(best[start + 1], best[start] + math.log10(max(alphabet, 10)))
        for end in range(start + 3, min(len(value), start + LONGEST) + 1):
            rank = costs.get(plain[start:end], costs.get(lower[start:end]))
            if rank is not None:
                changed = (lower[start:end] != value[start:end]) + (plain[start:end] != lower[start:end])
                best[end] = min(best[end], base + rank + changed * math.log10(4))
        if date := DATE.match(value, start):
            best[date.end()] = min(best[date.end()], base + math.log10(36500 if date.end() - start > 4 else 200))
        repeat, walk = repeats[start], walks[start]
        if repeat - start >= 3:
            best[repeat] = min(best[repeat], base + math.log10(alphabet * (repeat - start)))
        if walk - start >= 3:
            best[walk] = min(best[walk], base + math.log10(40 * (walk - start)))
    return best[-1]


def _other_values(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """(start, end) of each value after a credential word that doesn't begin inside one of ``spans``.

    A value ends at a blank or quote, at the next assignment, or where one of ``spans`` begins, and the search goes on
    from there.
    """
    spans = sorted(spans)
    starts, reach = [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))
    stops = sorted(starts + [m.start() for m in NEXT.finditer(text)])
    at = 0
    while m := CONTEXT.search(text, at):
        start = m.end()
        before = bisect_right(starts, start)
        if before and reach[before - 1] > start:
            at = reach[before - 1]
            continue
        stop = bisect_left(stops, start)
        at = VALUE.match(text, start, stops[stop] if stop < len(stops) else len(text)).end()
        if at > start and not (m.group().endswith(" is ") and _is_word(text[start:at])):
            yield start, at


def _is_word(value: str) -> bool:
    """Whether a value after "is" is just the next word of the sentence: letters alone, no more than a word has."""
    bare = value.rstrip(".,;:!?)")
    return bare.isalpha() and len(bare) <= LONGEST and bare[1:] == bare[1:].lower()


def find_secrets(text: str | None, threshold: float = 10.0, costs: dict[str, float] = _COMMON) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; offsets count characters."""
    if not text:
        return []
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += [(start, end, "password") for start, end in _other_values(text, spans) if guess_cost(text[start:end], costs) >= threshold]
    return sorted(spans, key=lambda s: (s[0], (*KINDS, "password").index(s[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, threshold: float = 10.0, words: Iterable[str] = (), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_assign, n_access, n_hex, n_password, base_sha256, spans.

    ``spans`` lists kind:start:end of all secrets, joined by commas; ``base_sha256`` is the hash of the same list
    without passwords. ``threshold`` is the least log10 of guesses for a password; ``words`` are those that cost few guesses, most frequent first (see
    ``corpus_words``). Null and empty texts have none.
    """
    costs = docs.sparkSession.sparkContext.broadcast(word_costs(words))

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_password long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text, threshold, costs.value)
            kinds = [s[2] for s in spans]
            base = _joined([s for s in spans if s[2] != "password"])
            rows.append((*(kinds.count(k) for k in (*KINDS, "password")), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_password", "base_sha256", "spans"])

    return docs.select(F.col(id_column), scan(F.col(text_column)).alias("found")).select(id_column, "found.*")
