"""All stages in turn over documents made up for this test."""

from __future__ import annotations

import made_up

import corpus_pipeline


def test_stages_hand_on_documents(spark, scratch):
    made_up.documents(spark, n=240).drop("size").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.schema == docs.schema
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0 and counts[5] > 0


def test_copies_with_blank_lines_leave_nothing(spark):
    text = "\n\n".join(" ".join(f"{part}{i}" for i in range(60)) for part in "abc")
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i in range(3)], made_up.SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.line_dedup(spark, docs, "").collect()] == [0]


def test_run(spark, scratch):
    made_up.documents(spark).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    assert pieces.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    assert pieces.filter("length > 2048").count() == 0
