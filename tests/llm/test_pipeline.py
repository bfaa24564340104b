"""Stages of the corpus pipeline on rows made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("repeated", [False, True])
def test_one_document_of_each_group_stays(spark, repeated):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("red green blue grey pink teal".split(), k=40)) + f" end{i}" for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t + " more") for i, t in enumerate(texts[:10])]
    if repeated:
        rows += [(3, texts[3]), (None, texts[4]), (None, "alone " * 9), (None, "alone " * 9), (None, None), (None, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, row double")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.text or "").removesuffix(" more") for r in kept.collect())
    assert got == sorted(texts + (["alone " * 9, "", ""] if repeated else []))
