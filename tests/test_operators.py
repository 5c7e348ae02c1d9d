"""Properties of the shared operators on generated rows: the either-key match never fans out and prefers
the first key, and newest-per-key does not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelwise.operators.latest import latest_per_key
from parcelwise.operators.matching import fallback_match

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(left=st.lists(st.tuples(KEYS, KEYS), min_size=1, max_size=12),
       right=st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 9), max_size=4))
def test_fallback_match_never_fans_out(spark, left, right):
    # made-up orders: (order key, cart key) and a lookup unique per key
    lrows = [(i, o, p) for i, (o, p) in enumerate(left)]
    ldf = spark.createDataFrame(lrows, "id long, o string, p string")
    rdf = spark.createDataFrame(list(right.items()) or [("zz", 0)], "k string, v int")
    out = fallback_match(ldf, rdf, "k", [("order", "o"), ("pack", "p")], how="left").collect()
    assert sorted(r.id for r in out) == [r[0] for r in lrows]
    for r in out:
        o, p = left[r.id]
        want = ("order", right[o]) if o in right else ("pack", right[p]) if p in right else (None, None)
        assert (r.matched_by, r.m_v) == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "hot"]), st.integers(0, 5), st.integers(0, 1000)),
                     min_size=1, max_size=30, unique_by=lambda r: r[2]),
       parts=st.integers(1, 6))
def test_latest_per_key_ignores_partitioning(spark, rows, parts):
    # made-up snapshots: (key, time, unique id); ties on time go to the greater id
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = sorted(tuple(r) for r in latest_per_key(df.repartition(parts), ["k"], ["t", "id"]).collect())
    best = {}
    for k, t, i in rows:
        if k not in best or (t, i) > (best[k][1], best[k][2]):
            best[k] = (k, t, i)
    assert got == sorted(best.values())
