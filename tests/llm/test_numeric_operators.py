"""Mixing, sharding, vector search, URL verdicts and token files against plain Python."""

import os
import random
from collections import Counter

import numpy as np

from parcelwise.llm import nearest, url_filter
from parcelwise.llm.mixing import mix_sources, repeat_by_mix, source_targets
from parcelwise.llm.sharding import difference, shard_documents, shard_groups
from parcelwise.llm.token_counts import count_tokens, list_files


def shared_targets(sizes, most=3.0):
    """The contract of the targets step by step: share, stop at the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, left = {}, set(order)
    while left:
        rate = (sum(sizes.values()) - sum(fixed.values())) / sum(weights[s] for s in left)
        above = {s for s in left if rate * weights[s] > most * sizes[s] + 1e-9}
        if not above:
            return fixed | {s: rate * weights[s] for s in left}
        fixed |= {s: most * sizes[s] for s in above}
        left -= above
    return fixed


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    sources = ["a", "b", "Z", "é", None, "tiny", "huge"]
    rows = [(i, "w " * rng.randint(0, 40), sources[min(int(rng.expovariate(0.5)), 6)]) for i in range(400)]
    rows += [(1000 + i, "w " * 60, "huge") for i in range(300)] + [(5000, None, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = shared_targets(sizes)
    for r in found:
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - targets[s]) < 1.01 for s in sizes)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs).collect()))
    again = repeat_by_mix(docs)
    assert again.columns == docs.columns and max(Counter(r.doc_id for r in again.collect()).values()) <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_sources_that_tie_share_everything(spark):
    sizes = {name: 100 for name in "abcdef"}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: round(r.target, 6) for r in found} == {"a": 50, "b": 100, "c": 150, "d": 50, "e": 100, "f": 150}


def test_shards_are_even_and_keep_groups(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 900)) for i in range(900)] + [(None, None), (None, None), (7, "é")]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    totals, slots, groups = Counter(), {}, {}
    for r in found:
        totals[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        groups.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert len(found) == len(rows) and all(len(g) == 1 for g in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(totals.values()) - min(totals.values()) < 0.02 * min(totals.values())
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_differencing_splits_over_levels(spark, monkeypatch):
    monkeypatch.setattr("parcelwise.llm.sharding.BUCKET", 10)
    groups = {f"g{i}": 1 + i * 7919 % 1000 for i in range(700)}
    totals = Counter()
    for r in shard_groups(spark.createDataFrame(list(groups.items()), "group string, size long"), 4).collect():
        totals[r.shard] += groups[r.group]
    assert sum(totals.values()) == sum(groups.values()) and max(totals.values()) - min(totals.values()) <= 20
    places, sums = difference(np.array([[0, 8], [0, 7], [0, 6], [0, 5], [0, 4]]))
    assert sorted(sums) == [14, 16] and len(places) == 5


def test_top_k_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 20)
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(400)} | {i: [0.5] * 8 for i in range(400, 430)}
    bad = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, [1.0] * 8)]
    frame = nearest.quantized(spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<double>"))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 430, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest.top_k(frame, frame.where("id % 20 = 0")).collect()} == want
    assert nearest.top_k(frame.limit(0), frame.limit(0)).count() == 0
    two = frame.where("id < 2")
    assert {tuple(r)[:3] for r in nearest.top_k(two, two).collect()} == {(0, 1, 1), (1, 1, 0)}


RULES = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "bad.org"), url_filter.Rule("allow", "bad.org", "/ok/")]


def test_rules_and_url_parts(spark):
    # Invented addresses.
    urls = {1: "http://A.ORG/x?y#z", 2: "https://www.bad.org/ok/1", 3: "https://notbad.org/", 4: "x.bad.org/ok/", 5: None, 6: "http://bad.org?q=/ok/",
            7: "ftp://BAD.org/É#a?b", 8: "http://é.com"}
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("a.org", "/x", "org/"), 2: ("www.bad.org", "/ok/1", "bad.org/ok/"), 3: ("notbad.org", "/", "org/"), 4: ("", "", None), 5: ("", "", None),
        6: ("bad.org", "", None), 7: ("bad.org", "/É", "bad.org/"), 8: ("é.com", "", None)}
    assert found[7].verdict == "block" and found[2].verdict == "allow"


def test_trees_carry_rules_to_other_urls(spark):
    """Spam sections are blocked on one host; the held-out ones lie on a host that no rule names."""
    rows = [(i, f"http://{host}.test/{'win-cash-77' if i % 3 == 0 else 'article'}/{i}") for i, host in enumerate(["known", "new"] * 300)]
    rules = [url_filter.Rule("allow", "known.test"), url_filter.Rule("block", "known.test", "/win-cash-77/")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    right = sum((r.verdict == "block") == (r.page_id % 3 == 0) for r in found)
    assert len(found) == 300 and right >= 0.9 * len(found)


def test_token_files(spark, scratch):
    rng = random.Random(9)
    want = set()
    for name, last in (("a", []), ("b", [5, 5]), ("c", [9])):
        lengths = [rng.choice([0, 1, 3, 50]) for _ in range(40)]
        tokens = [t for n in lengths for t in [7] * n + [9]] + last
        np.array(tokens, dtype="<u2").tofile(os.path.join(scratch, name))
        lengths += {"a": [], "b": [2], "c": [0]}[name]
        want |= {(name, i, n) for i, n in enumerate(lengths)}
    open(os.path.join(scratch, "empty"), "w").close()
    for block in (1, 7, 1 << 20):
        found = count_tokens(list_files(spark, scratch), separator=9, block_tokens=block).collect()
        assert {(os.path.basename(r.path), r.position, r.tokens) for r in found} == want
