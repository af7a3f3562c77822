"""Toxicity classifier: averaged vectors of character n-grams and a linear softmax.

A word is the bag of its character n-grams, so a misspelt or inflected insult shares most of its vectors with the known one. As one
insult is lost in the average over a long text, each two words are a bag of their own, and a text is as toxic as its worst bag.
Training picks the worst bag of each labelled text by the model so far, fits vectors and softmax to these bags together, and repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import chunks
from roadpulse.llm.texts import from_texts
from roadpulse.session import written

# Labelled rows that a model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 8_000
BAG_WORDS = 2
SIZES = range(3, 7)
BUCKETS = 1 << 18
DIMENSIONS = 8
# N-grams of fewer labelled texts keep a zero vector.
LEAST_TEXTS = 4
TURNS, STEPS, BATCH, RATE = 4, 1000, 64, 0.5
# Keeps the steps of seldom n-grams small.
DAMPING = 0.1
# An n-gram's share of toxic texts counts as seen in so many more texts of the usual share.
USUAL_TEXTS = 10


@dataclass
class SubwordModel:
    """Vectors of hashed n-grams and the weights of both labels."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """What an n-gram's vector, and the bias, add to label 1 over label 0."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32), float(self.bias[1] - self.bias[0])


class Bags:
    """The bags of n-grams of some texts; the bags of a text follow each other."""

    def __init__(self, texts: list[bytes | None]):
        lowered = [(text or b"").decode("utf-8", "replace").lower() for text in texts]
        self.chars = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
        space = (self.chars == 32) | ((self.chars >= 9) & (self.chars <= 13))
        spaces = np.flatnonzero(space)
        # How far the next white space is.
        self.room = np.repeat(spaces, np.diff(spaces, prepend=0)) - np.arange(spaces[-1])
        before = np.flatnonzero(space[:-1] & ~space[1:])
        texts_at = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        self.text_of_char = np.repeat(np.arange(len(texts)), np.diff(texts_at))
        words = np.searchsorted(before, texts_at)
        number = np.arange(len(before)) - np.repeat(words[:-1], np.diff(words))
        self.starts = before[number % BAG_WORDS == 0]
        self.bounds = np.searchsorted(self.starts, texts_at)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size: the bucket of the n-gram at each character, and whether it lies within one word and its borders."""
        code = np.zeros(len(self.text_of_char), dtype=np.uint32)
        for size in range(1, SIZES[-1] + 1):
            code = code[:len(self.chars) - size + 1] * np.uint32(0x9E3779B1) + self.chars[size - 1:][:len(code)]
            if size in SIZES:
                mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                yield (mixed >> np.uint32(14)).astype(np.int32), self.room[:len(code)] >= size - 1

    def means(self, margins: np.ndarray) -> np.ndarray:
        """The average margin of each bag."""
        total, count = np.zeros(len(self.chars), dtype=np.float32), np.zeros(len(self.chars), dtype=np.int32)
        for buckets, inside in self.grams():
            total[:len(inside)] += margins[buckets] * inside
            count[:len(inside)] += inside
        if not len(self.starts):
            return np.zeros(0)
        return np.add.reduceat(total, self.starts) / np.maximum(1, np.add.reduceat(count, self.starts))

    def worst(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest average of each text, and its bag; 0 and -1 without words."""
        means = self.means(margins)
        highest, place = np.zeros(len(self.bounds) - 1), np.full(len(self.bounds) - 1, -1)
        some = np.flatnonzero(np.diff(self.bounds))
        if len(some):
            highest[some] = np.maximum.reduceat(means, self.bounds[some])
            owner = np.repeat(np.arange(len(highest)), np.diff(self.bounds))
            hits = np.flatnonzero(means == highest[owner])[::-1]
            place[owner[hits]] = hits
        return highest, place

    def content(self, bags: np.ndarray) -> list[np.ndarray]:
        """Buckets of all n-grams of the given bags."""
        ends = np.append(self.starts[1:], len(self.chars))
        grams = list(self.grams())
        return [np.concatenate([buckets[self.starts[i]:ends[i]][inside[self.starts[i]:ends[i]]] for buckets, inside in grams]) for i in bags]


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Bags, np.ndarray]]:
    for batch in batches:
        texts, labels = batch.column("text").to_pylist(), batch.column("label").to_numpy()
        for low, high in chunks(texts):
            yield Bags(texts[low:high]), labels[low:high]


def _gram_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label an n-gram stands."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for bags, labels in _texts_of(batches):
        seen = np.unique(np.concatenate([bags.text_of_char[:len(inside)][inside] * BUCKETS + buckets[inside] for buckets, inside in bags.grams()]))
        for label in (0, 1):
            counts[label] += np.bincount(seen[labels[seen // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"bucket": pa.array(at), "clean": pa.array(counts[0, at]), "toxic": pa.array(counts[1, at])})


def worst_bags(sample: DataFrame, margins: np.ndarray, turn: int) -> pd.DataFrame:
    """The bags to learn from: of each text the worst one, and of a clean text also one drawn by chance.

    Returns ``label``, the different ``buckets`` of a bag and how many ``times`` it has each.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bags, labels in _texts_of(batches):
            place, counts = bags.worst(margins)[1], np.diff(bags.bounds)
            drawn = bags.bounds[:-1] + np.random.default_rng(turn).integers(0, 1 << 40, len(counts)) % np.maximum(1, counts)
            some, clean = counts > 0, (counts > 0) & (labels == 0)
            found = [np.unique(x, return_counts=True) for x in bags.content(np.concatenate([place[some], drawn[clean]]))]
            yield pa.record_batch({"label": pa.array(np.concatenate([labels[some], labels[clean]]).astype(np.int32)),
                                   "buckets": pa.array([x for x, _ in found], pa.list_(pa.int32())),
                                   "times": pa.array([x for _, x in found], pa.list_(pa.int32()))})

    return sample.mapInArrow(pick, "label int, buckets array<int>, times array<int>").toPandas()


def fit(model: SubwordModel, bags: pd.DataFrame, common: np.ndarray, squares: np.ndarray, random: np.random.Generator) -> None:
    """Gradient descent over vectors and softmax together. ``squares`` holds each vector's squared gradients so far."""
    labels, buckets, times = (bags[x].to_numpy() for x in ("label", "buckets", "times"))
    for _ in range(STEPS if len(labels) else 0):
        rows = random.integers(0, len(labels), BATCH)
        grams, weight = np.concatenate(buckets[rows]), np.concatenate(times[rows]).astype(float)
        bag = np.repeat(np.arange(BATCH), [len(buckets[i]) for i in rows])
        weight /= np.maximum(1, np.bincount(bag, weight, BATCH))[bag]
        distinct, place = np.unique(grams, return_inverse=True)
        share = np.zeros((BATCH, len(distinct)))
        share[bag, place] = weight * common[grams]
        mean = share @ model.vectors[distinct]
        logits = mean @ model.weights + model.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[labels[rows]]
        slope = share.T @ (error @ model.weights.T)
        squares[distinct] += slope ** 2
        model.vectors[distinct] -= RATE * slope / np.sqrt(squares[distinct] + DAMPING)
        model.weights -= 0.05 * mean.T @ error / BATCH
        model.bias -= 0.05 * error.mean(axis=0)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Fits the classifier to ``labels`` (``doc_id, toxic``) on the ``text`` of ``docs``.

    At most 8,000 labelled documents are used, a sample by hash. Null labels and ids are left out; of conflicting labels the higher
    counts. Without labels of both kinds every text scores the share of label 1, or 0.5 if there are none.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    sample = written(texts.join(F.broadcast(known), "doc_id").select("text", "label"), "labelled-texts")
    random = np.random.default_rng(7)
    model = SubwordModel(np.zeros((BUCKETS, DIMENSIONS)), random.normal(0, 0.7, (DIMENSIONS, 2)), np.zeros(2))
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        model.bias[1] = np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
        return model
    grams = sample.mapInArrow(_gram_texts, "bucket long, clean long, toxic long").groupBy("bucket")
    grams = grams.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).toPandas()
    common = np.zeros(BUCKETS, dtype=bool)
    common[grams["bucket"]] = True
    # The first bags are chosen by how much more often toxic texts have their n-grams.
    margins = np.zeros(BUCKETS, dtype=np.float32)
    usual = counts[1] / (counts[0] + counts[1])
    share = (grams["toxic"] + USUAL_TEXTS * usual) / (grams["toxic"] + grams["clean"] + USUAL_TEXTS)
    margins[grams["bucket"]] = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    squares = np.zeros_like(model.vectors)
    for turn in range(TURNS):
        fit(model, worst_bags(sample, margins, turn), common, squares, random)
        margins = model.margins()[0]
    return model


def score_toxicity(docs: DataFrame, model: SubwordModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``: how likely label 1 is, 0 to 1, for each row.

    Null texts count as empty; texts without words score by the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.margins())

    def compute(texts: list[bytes | None]) -> dict:
        margins, bias = shared.value
        worst = [Bags(texts[low:high]).worst(margins)[0] for low, high in chunks(texts)]
        return {"score": 1 / (1 + np.exp(-np.concatenate([*worst, []]) - bias))}

    return from_texts(docs, compute, "score double", keep)
