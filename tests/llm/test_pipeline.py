"""All stages of the corpus pipeline over the sample documents and rows planted among them."""

from __future__ import annotations

import re

import corpus_pipeline
from starloom.llm.queries import table


def test_planted_rows_go_or_stay_as_each_stage_says(spark, small, tmp_path, monkeypatch):
    """The planted rows, their address and card number are made up for this test."""
    docs = table(spark, small, "documents")
    long_texts = docs.filter("lang = 'en' AND n_chars > 1500").orderBy("doc_id").limit(3).collect()
    base, near, private = (r["text"] for r in long_texts)
    item = table(spark, small, "benchmark").orderBy("item_id").first()["text"]
    some, others = (" ".join(private.split()[a : a + 60]) for a in (0, 60))
    planted = {
        1001: base,
        1002: near + " and one more",
        1003: f"{some} {item} the end",
        1004: f"write to made.up@example.org or pay 4539 1488 0343 6467 {others}",
        1005: "12 34 !!",
        1006: "",
        1007: None,
    }
    rows = spark.createDataFrame([(i, t, None, "src1", len(t or "")) for i, t in planted.items()], docs.schema)
    folder = str(tmp_path / "tables")
    docs.unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, small, "benchmark").write.parquet(f"{folder}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "new_work_dir", lambda spark, purpose: str(tmp_path / "stages"))

    mixture = corpus_pipeline.run(spark, folder)

    stages = [spark.read.parquet(str(tmp_path / "stages" / str(i))) for i in range(len(corpus_pipeline.STAGES))]
    ids = [{r["doc_id"] for r in s.select("doc_id").collect()} for s in stages]
    assert all(set(s.columns) == set(docs.columns) for s in stages[:-1])
    assert {1001, 1002, 1003, 1004} <= ids[0] and not {1005, 1006, 1007} & ids[0]
    assert ids[0] - ids[1] >= {1001, 1002} and {1003, 1004} <= ids[1]
    assert {long_texts[0]["doc_id"], long_texts[1]["doc_id"]} <= ids[1]
    assert 1003 not in ids[2] and 1004 in ids[2]
    assert ids[3] == ids[2]
    masked = stages[3].filter("doc_id = 1004").first()
    assert "example.org" not in masked["text"] and not re.search("4539|6467", masked["text"])
    assert masked["n_chars"] == len(masked["text"])
    assert ids[4] <= ids[3] and mixture.count() == stages[4].count() > 0


def test_empty_tables_give_an_empty_mixture(spark, small, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, small, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
