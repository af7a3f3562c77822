"""Quality classifier: an additive model over measures of a text's form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.additive_model import AdditiveModel, train
from roadpulse.llm.texts import from_texts

# Labelled rows that a model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

# Kinds of bytes whose share of a text is a feature each.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>~^_=+{}[]\\@", b"!?", b".,;:'\"()-", b"\n",
              bytes(range(128, 256)), bytes(range(9)) + bytes(range(14, 32))]
KIND_OF_BYTE = np.array([[byte in kind for kind in BYTE_KINDS] for byte in range(256)], dtype=float)


def features(text: bytes | None) -> list[float]:
    """Measures of a whole text; all zero if it is empty or null."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ KIND_OF_BYTE / max(1, len(text))
    count = max(1, len(words))
    return [*shares, float(np.log1p(len(words))), (len(text) - text.count(b" ")) / count, len(set(words)) / count,
            sum(map(bytes.__eq__, words, words[1:])) / count, len(set(lines)) / len(lines),
            sum(map(bytes.isupper, words)) / count]


def feature_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, dtype=float).reshape(len(rows), len(features(None)))


def train_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fits the classifier to ``labels`` (``doc_id, quality``) on the ``text`` of ``docs``.

    At most 20,000 labelled documents are used, a sample by hash. Null labels and ids are left out; of
    conflicting labels the lower counts. Without labels every text scores 0.5.
    """
    known = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = from_texts(rows, lambda texts: {"features": [features(x) for x in texts]}, "features array<double>", ["label"])
    sample = sample.toPandas()
    return train(feature_matrix(sample["features"].tolist()), sample["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``: how likely label 1 is, 0 to 1, for each row; null texts count as empty."""
    return from_texts(docs, lambda texts: {"score": model.score(feature_matrix([features(x) for x in texts]))},
                      "score double", keep)
