"""Near-duplicate classes against a comparison of all pairs."""

import random
import re

from parcelwise.llm.components import connected_components
from parcelwise.llm.near_duplicates import keep_one_of_each, near_duplicate_classes, prefix_length

SCHEMA = "doc_id long, text string, class_id string"


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def texts_for_test():
    """Invented texts: unrelated ones, copies, and copies with some words changed."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    bases = [[word() for _ in range(n)] for n in (3, 40, 90, 200, 200)]
    rows = [" ".join(b) for b in bases]
    for base in bases[1:]:
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            changed = list(base)
            for i in rng.sample(range(len(base)), changes):
                changed[i] = word()
            rows.append(" ".join(changed))
    return rows


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    links = {i: set() for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
                links[a].add(dict(rows)[b])
                links[b].add(dict(rows)[a])
    return {i: (group[i], len(links[i] - {dict(rows)[i]})) for i in sets}


def test_classes_and_links_equal_all_pairs(spark):
    rows = list(enumerate(texts_for_test()))
    found = near_duplicate_classes(spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, None, None), (3, "", None), (4, " \n", None), (5, "one two", None), (6, "one two", None),
            (None, "one two", None), (7, "x " * 30_000, None), (7, "x " * 30_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.class_id, r.n_copies, r.n_links) for r in near_duplicate_classes(docs).collect()}
    assert found == {(1, 1, 1, 0), (2, 2, 1, 0), (3, 3, 1, 0), (4, 4, 1, 0), (5, 5, 3, 0), (6, 5, 3, 0), (None, 5, 3, 0), (7, 7, 2, 0)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 7]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays_when_rows_repeat(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(1, "", "x"), (1, "", "x"), (2, None, "x"), (2, None, "x"), (3, text, "x"), (3, text, "x"), (3, text + " more", "x"),
            (4, text, "x"), (3, other, "x"), (None, "w", "x"), (None, "w", "x")]
    kept = [(r.doc_id, (r.text or "")[:2]) for r in keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(kept, key=str) == sorted([(1, ""), (1, ""), (2, ""), (2, ""), (3, "w0"), (3, "v0"), (None, "w")], key=str)


def test_prefixes_shorten_until_the_recall_is_met():
    depth = prefix_length(0.8, 12, 0.9995)
    assert 1 - (1 - 0.8 ** depth) ** 12 >= 0.9995 > 1 - (1 - 0.8 ** (depth + 1)) ** 12


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}
