"""The corpus pipeline from end to end on a small made-up corpus."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_whole(spark, scratch):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item = words(20)
    docs = [(i, words(60), "en", f"s{i % 2}", 0) for i in range(40)]
    near = docs[3][1].rsplit(" ", 1)[0] + " changed"
    bad = "vile rotten scum"
    docs += [(100, docs[3][1], "en", "s1", 0), (101, near, "en", "s1", 0), (102, f"{words(30)} {item} {words(30)}", "en", "s0", 0)]
    docs += [(200 + i, f"{bad} {words(20)} {bad} {words(5)} {bad}", "en", "s0", 0) for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(d[0], 1, int(d[0] >= 200)) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    rows = out.collect()
    texts = {d[0]: d[1] for d in docs}
    assert all(r.text == texts[r.doc_id] for r in rows)
    kept = {r.doc_id for r in rows}
    assert len(kept & {3, 100, 101}) == 1 and 102 not in kept and not any(i >= 200 for i in kept)
    # source s1 weighs more, so the mix takes all of it
    assert {i for i in range(40) if i % 2} - {3} <= kept
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
