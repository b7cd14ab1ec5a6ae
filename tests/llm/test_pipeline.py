"""The whole pipeline over a small folder of made-up tables."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, make_docs, prose, scratch_dir):
    passage, item = prose(40, 80), prose(41, 30)
    texts = {k: prose(1000 + k, 90) for k in range(60)}
    texts |= {k: f"{prose(1000 + k, 80)} gromfa gromfa wexilon wexilon" for k in range(60, 120)}  # made-up insults
    texts |= {200: f"{prose(2000, 60)}\n{passage}", 201: f"{prose(2001, 60)}\n{passage}", 202: f"{texts[3]} end", 203: f"{prose(2003, 40)} {item}"}
    texts |= {204: prose(2004, 28), 205: f"{prose(2004, 28)} more"}
    texts |= {300: None, 301: "", 302: " \n"}
    make_docs(list(texts.items())).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, 1, int(k >= 60)) for k in range(120) if k % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = run(spark, scratch_dir).collect()
    left = {r.doc_id for r in packed}
    assert [name for name, _ in STAGES] == ["toxicity", "line dedup", "n-gram Jaccard join", "benchmark decontamination", "packing"]
    assert {200, 201, 204, 300, 301, 302} <= left and not {203, 205} & left
    assert len(left & set(range(60))) >= 57 and len(left & set(range(60, 120))) <= 3
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    assert tokens[201] < 0.6 * tokens[200] and tokens[202] < 5
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
