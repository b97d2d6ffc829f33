"""The corpus pipeline over a small corpus, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == list(corpus_pipeline.COLUMNS), name
        counts.append(docs.count())
    raw, good, distinct, cut, mixed = counts
    assert 0.7 * raw < good < raw and 0.7 * good < distinct < good and cut == distinct and mixed > cut
    pieces = corpus_pipeline.packed_sequences(spark, docs, odd).collect()
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
