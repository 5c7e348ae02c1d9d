"""Phrase mining, source divergence and common lines against plain Python, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from parcelwise.llm import collocations as phrases
from parcelwise.llm.common_lines import drop_common_lines
from parcelwise.llm.divergence import shares, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed, n, words=("the", "The", "of", "été", "Été", "x-1", "a\x00b", "rare", " ", "b")):
    rng = random.Random(seed)
    ends = (" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ",", "?! ")
    return ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(40))) for _ in range(n)]


def phrase_table(rows, min_count, absorb, top):
    totals, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in often.items():
            for s in range(2, len(p)):
                for i in range(len(p) - s + 1):
                    longer[p[i:i + s]] = max(longer[p[i:i + s]], a)
        ranked = []
        for p, a in often.items():
            if not longer[p] or 100 * longer[p] < absorb * a:
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


def test_collocations_match_plain_counting(spark):
    rows = [(lang, text) for i, text in enumerate(made_up_texts(1, 200)) for lang in ("en", None, "und", "")[i % 4:][:1]]
    rows += [("en", None), ("en", ""), (None, None), ("long", "the of été " * 150_000), ("long", "the of. " * 30), ("blank", " \n ")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS phrase")
    for absorb, top in ((100, 2000), (60, 7)):
        got = {tuple(r) for r in phrases.collocations(docs, min_count=4, absorb_percent=absorb, top=top).collect()}
        assert got == phrase_table(rows, 4, absorb, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = [("en", "", 9 * 10**12), ("en", "a", 3 * 10**12), ("en", "b", 7 * 10**11), ("en", "a b", 5 * 10**11 + 1)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    row = phrases.collocations(spark.createDataFrame([("en", "a")], "lang string, text string")).first()
    assert row.score == 1000 * (5 * 10**11 + 1) * 9 * 10**12 // (3 * 10**12 * 7 * 10**11)


def test_trie_counts_and_spills_sorted_runs():
    rng = random.Random(3)
    trie, expected, got = phrases.PhraseTrie(width=5, burst=3, limit=60), Counter(), Counter()
    for _ in range(300):
        new = Counter(tuple([rng.randrange(1, 5) for _ in range(size)] + [0] * (5 - size)) for size in rng.choices([2, 3, 4, 5], k=10))
        expected += new
        trie.add(np.array(sorted(new), dtype=">u4"), np.array([new[p] for p in sorted(new)]))
        if trie.size >= trie.limit:
            for run, counts in trie.spill():
                run = [tuple(p) for p in run.tolist()]
                assert run == sorted(run) and len({p[0] for p in run}) == 1
                got += Counter(dict(zip(run, counts)))
            assert trie.size <= trie.limit // 2
    for run, counts in trie.spill(everything=True):
        got += Counter(dict(zip(map(tuple, run.tolist()), counts)))
    assert got == expected and trie.size == 0


def test_phrases_across_slices_count_once(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 20)
    text = "a b c a b. b c a b a\tc " * 40
    everything = SimpleNamespace(value=np.full(phrases.FILTER_BITS // 8, 255, dtype=np.uint8))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], ["lang", "text"])
    got = Counter()
    for out in phrases._count_phrases(2, 5, everything, everything, limit=30)(iter([batch])):
        for prefix, rest, n in zip(*(out[c].to_pylist() for c in ("prefix", "rest", "n"))):
            got[f"{prefix} {rest}".strip()] += n
    expected = Counter()
    for piece in text.split("."):
        words = piece.split()
        expected.update(" ".join(words[i:i + k]) for k in range(2, 6) for i in range(len(words) - k + 1))
    assert got == expected


def divergences(rows, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        text, lang, source = (v or "" for v in row)
        found = Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        sources[lang].add(source)
        documents[lang].update(found.keys())
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    out, apart = set(), lambda p, q: (p - q) ** 2 // q
    for lang in sources:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = {}
        for s in [*sources[lang], None]:
            n = sum(counts[lang, s][t] for t in kept)
            share[s] = [1 + 10**9 * (counts[lang, s][t] + 1) // (n + len(kept)) for t in kept]
        for s in sources[lang]:
            pairs = [(o, sum(map(apart, share[s], share[o]))) for o in sources[lang] - {s}]
            terms = [(t, apart(p, q)) for t, p, q in zip(kept, share[s], share[None]) if counts[lang, s][t] and p > q]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(order)}
    return out


def test_divergences_match_plain_counting(spark):
    rng = random.Random(5)
    rows = [(t, rng.choice(["en", "de", None, ""]), rng.choice(["web", "news", None, "b"])) for t in made_up_texts(4, 150)]
    rows += [(None, "en", "silent"), ("12 34", "fr", "x"), ("", "fr", "y"), ("word " * 400_000, "en", "long"), ("alone", "it", "z")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS item", "2 AS value")
    assert {tuple(r) for r in source_divergence(docs, top_terms=3).collect()} == divergences(rows, 3)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    rng = random.Random(6)
    totals = [rng.randrange(1, 9 * 10**15) for _ in range(500)]
    counts = [rng.randrange(t) for t in totals]
    assert shares(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * (c + 1) // t for c, t in zip(counts, totals)]


def test_common_lines(spark):
    rng = random.Random(7)
    lines = ["Menu", " menu\t", "MENÜ", "menü", "Menü", "", " ", "©", "rare 1", "Home \r", "home", "Straße", "İx", "ix"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12))) + f"\nown {i}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "menu"), (103, "menu"), (102, "menu"), (None, "menu\nx"), (None, "menu\nx"), (None, None)]
    rows += [(104, "only here\n" * 50), (105, "menu\n" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "doc_id AS position", "'h' AS hash", "7 AS n_lines")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for least, chars in ((10, 1), (20, 3)):
        holders = defaultdict(set)
        for row in rows:
            for line in (row[1] or "").split("\n"):
                holders[key(line)].add(row)
        expected = []
        for doc_id, text in rows:
            own = (text or "").split("\n")
            kept = [x for x in own if len(key(x)) < chars or len(holders[key(x)]) < least]
            expected.append((doc_id, "\n".join(kept), doc_id, "h", len(own), len(own) - len(kept)))
        got = drop_common_lines(docs, min_documents=least, min_chars=chars)
        assert got.columns == ["doc_id", "text", "position", "hash", "n_lines", "n_dropped"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert drop_common_lines(docs.limit(0)).count() == 0
