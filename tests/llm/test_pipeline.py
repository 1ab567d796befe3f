"""The corpus pipeline keeps columns and texts as they are. All documents are made up for the tests."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from test_corpus import words

CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score string, leads int, _id string, _lang string, others string, odd_id int"


def test_columns_and_repeated_ids_come_through(spark):
    rows = []
    for k in range(240):
        text = " ".join(words(k, 60, "an the re in" if k % 2 else "ou les des qu"))
        rows.append((k, text, "en" if k % 2 else "fr", None, len(text), "mine", k, "i", "l", "o", 7))
    rows.append((3, " ".join(words(900, 60, "an the re in")), *rows[3][2:]))
    rows.append((500, rows[8][1], *rows[8][2:]))
    docs = spark.createDataFrame(rows, CLASHING)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(k, int(k % 8 < 6), 0) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    known = {tuple(row) for row in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and {tuple(row) for row in kept.collect()} <= known
    single = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert single.columns == docs.columns
    assert sorted(tuple(row)[:2] for row in single.collect()) == sorted(row[:2] for row in rows[:-1])
