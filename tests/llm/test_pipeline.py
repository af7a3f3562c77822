"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_one_row_stays_of_each_group_of_near_copies(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd")
    rows = [(None, a), (None, a), (None, a + " end"), (5, b), (5, b), (6, b), (1, c), (2, c), (2, d), (None, d), (7, None), (7, None), (None, "")]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(x["doc_id"], (x["text"] or "-")[0]) for x in kept.collect()]
    assert sorted(found, key=str) == sorted([(None, "a"), (5, "b"), (1, "c"), (2, "d"), (7, "-"), (7, "-"), (None, "-")], key=str)
