"""Operators on texts of a million characters without a break. All texts are made up for the tests."""

from __future__ import annotations

import random

from roadpulse.llm.fertility import measure_texts
from roadpulse.llm.secrets import find_secrets


def test_secrets_in_one_long_string(spark):
    letters = random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0123456789+/", k=1_000_000)
    docs = spark.createDataFrame([(1, "see " + "".join(letters)), (2, "g" * 1_000_000)], "doc_id long, text string")
    ratios = [1.0 if pair % 128 != pair // 128 else -1.0 for pair in range(128 * 128)]
    found = {row["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in row["secrets"]] for row in find_secrets(docs, ratios, ["doc_id"]).collect()}
    assert found == {1: [("random", 4, 1_000_004)], 2: []}


def test_fertility_of_long_white_space(spark):
    texts = ["word" + " " * 2_000_000 + "word", "\n" * 300_000, "word " * 50]
    rows = measure_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    found = {row["doc_id"]: row for row in rows}
    assert found[0]["n_words"] == 2 and found[0]["n_tokens"] > 2 and found[1]["n_words"] == 0 and found[2]["n_words"] == 50
