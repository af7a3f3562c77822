"""Alignment of two tokenizers over the same texts.

Both cut a text into tokens that cover its bytes. A token's start lies in exactly one token of the other side, which an
ordered merge by start finds; the pairs found from both sides are all pairs of tokens that share a byte. Where two tokens
end together, both sides agree on a border, and the tokens between two such borders form a group. Each pair of tokens that ends together
links their ids; how often a pair of ids is linked in the whole corpus tells which tokens of one side stand for one of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.llm.vocabularies import ByteVocabulary, PieceVocabulary
from roadpulse.session import written

# Texts are aligned in batches of so many bytes; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20
# Rows whose id pairs are looked up together hold about so many bytes of text.
BLOCK_BYTES = 4 << 20

# Two ids in one number; enough for two vocabularies of 65,536 tokens.
PAIR = np.dtype(np.uint32)

MEASURES = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary, block long"
COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share a byte, as rows of ``start, end, token`` of both sides.

    ``a`` and ``b`` have ``doc, start, end, token``, ordered by start; starts grow from one document to the next.
    """
    of_a = pd.merge_asof(a, b.assign(start_b=b["start"]), on="start", by="doc", suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b, a.assign(start_a=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens that start together are found from both sides.
    of_b = of_b[of_b["start_a"] != of_b["start"]]
    names = ["doc", "end_a", "token_a", "end_b", "token_b"]
    return pd.concat([of_a[names], of_b[names]], ignore_index=True)


def token_frame(ids: list[np.ndarray], lengths: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    """The tokens of consecutive texts, the first bytes of which stand at ``offsets``."""
    token = np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    end = np.cumsum(lengths[token]) + offsets[0]
    return pd.DataFrame({"doc": doc, "start": end - lengths[token], "end": end, "token": token})


class Aligner:
    """Aligns batches of texts by two vocabularies."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        self.sides = ByteVocabulary(byte_vocabulary), PieceVocabulary(piece_vocabulary)
        self.lengths = [np.array([len(x) for x in side.tokens], dtype=np.int64) for side in self.sides]
        numbers = [str(i) for i in range(max(map(len, self.lengths)))]
        self.written = np.array([[x + mark for x in numbers] for mark in ",|;"], dtype=object)

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the text is empty or one side's tokens don't spell a space and the text."""
        whole = (text or b"").decode("utf-8", "replace")
        ids = self.sides[0].encode(" " + whole), self.sides[1].encode(whole)
        if text and all(b"".join(side.tokens[x].tolist()) == b" " + text for side, x in zip(self.sides, ids)):
            return ids
        return ids[0][:0], ids[1][:0]

    def align(self, texts: list[bytes | None]) -> dict[str, list]:
        """For each text: numbers of tokens and groups, a digest of its groups, and its linked id pairs."""
        encoded = [self.encode(text) for text in texts]
        sizes = [self.lengths[0][a].sum() for a, _ in encoded]
        offsets = np.cumsum([0, *sizes])
        a, b = (token_frame([x[i] for x in encoded], self.lengths[i], offsets) for i in (0, 1))
        pairs = overlaps(a, b)
        linked = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
        codes = (linked["token_a"] * len(self.lengths[1]) + linked["token_b"]).to_numpy(dtype=PAIR)
        bounds = np.searchsorted(linked["doc"], np.arange(len(texts) + 1))
        digests = self._digests(a, b, linked["end_a"].to_numpy(), len(texts))
        groups = np.diff(bounds)
        return {"n_a": [len(x) for x, _ in encoded], "n_b": [len(x) for _, x in encoded], "n_groups": groups.tolist(),
                "groups_sha256": digests, "links": [codes[low:high].tobytes() for low, high in zip(bounds, bounds[1:])]}

    def _digests(self, a: pd.DataFrame, b: pd.DataFrame, borders: np.ndarray, count: int) -> list[str]:
        """Digests of ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""
        group_a, group_b = (np.searchsorted(borders, side["end"]) for side in (a, b))
        out, docs = np.empty(len(a) + len(b), dtype=object), np.empty(len(a) + len(b), dtype=np.int64)
        for side, group, place, mark in ((a, group_a, np.arange(len(a)) + np.searchsorted(group_b, group_a), 1),
                                         (b, group_b, np.arange(len(b)) + np.searchsorted(group_a, group_b, "right"), 2)):
            last = np.append(group[1:] != group[:-1], [True] * bool(len(group)))
            out[place] = self.written[np.where(last, mark, 0), side["token"].to_numpy()]
            docs[place] = side["doc"]
        bounds = np.searchsorted(docs, np.arange(count + 1))
        return [hashlib.sha256("".join(out[low:high].tolist())[:-1].encode()).hexdigest() if high > low else ""
                for low, high in zip(bounds, bounds[1:])]


def batches_of(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text or b"")
    if start < len(texts):
        yield start, len(texts)


def _distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different id pairs of each block, with their numbers, summed over a batch."""
    for batch in batches:
        links, blocks = batch.column("links").to_pylist(), batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for low, high in zip(cuts, cuts[1:]):
            pairs, counts = np.unique(np.frombuffer(b"".join(links[low:high]), dtype=PAIR), return_counts=True)
            yield pa.record_batch({"block": pa.array(np.full(len(pairs), blocks[low] if high > low else 0)), "pair": pa.array(pairs.astype(np.int64)), "n": pa.array(counts)})


def align_tokenizers(docs: DataFrame, keep: list[str], byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How two public vocabularies cut up each text: the columns ``keep`` and, for each row, ``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``byte_vocabulary`` is the path of a byte-level JSON vocabulary (side A, which gets a space before the text) and ``piece_vocabulary`` that of a piece model with byte
    fallback (side B, which adds this space itself). ``n_links`` counts pairs of tokens that end together, ``count_sum`` adds up how often each link's
    pair of ids is linked in all of ``docs``, and ``n_best`` counts the links than which the B id has no more frequent one. Texts that are null,
    empty, or not spelled exactly by the tokens of either side have zeros and an empty digest. Repeated rows count each
    time. Columns of ``docs`` with the names of new ones are replaced.

    The different pairs of a block of rows are counted and looked up once, so a pair that every text has costs one row for each block.
    """
    spark = docs.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        contents = a.read(), b.read()
    size_a, size_b = ByteVocabulary(contents[0]).tokens.size, PieceVocabulary(contents[1]).tokens.size
    if size_a * size_b > 2**32:
        raise ValueError(f"vocabularies of {size_a} and {size_b} tokens are too large to be aligned")
    files = spark.sparkContext.broadcast(contents)
    keep = [name for name in keep if name not in StructType.fromDDL(COUNTS).names]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in keep)).alias("kept"),
                       F.col("text").cast("string").cast("binary").alias("text"))
    schema = StructType([rows.schema["kept"], *StructType.fromDDL(MEASURES)])
    made = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, size = Aligner(*files.value), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in batches_of(texts):
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0
                size += sum(len(x or b"") for x in texts[low:high])
                new = aligner.align(texts[low:high]) | {"block": [block] * (high - low)}
                yield pa.RecordBatch.from_arrays([batch.column("kept")[low:high], *(pa.array(new[x.name], x.type) for x in list(made)[1:])], schema=made)

    aligned = written(rows.mapInArrow(align, schema), "aligned-texts", compression="zstd")
    found = aligned.select("block", "links").mapInArrow(_distinct_pairs, "block long, pair long, n long")
    found = written(found.groupBy("block", "pair").agg(F.sum("n").alias("n")), "linked-pairs")
    counts = found.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("token_b", F.col("pair") % size_b)
    highest = counts.groupBy("token_b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "token_b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = found.join(counts, "pair").select("block", "pair", "count", "best")

    out = StructType([aligned.schema["kept"], *StructType.fromDDL(COUNTS)])
    names = out.names[1:]

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        pairs, count, best = (answers.column(x).to_numpy() for x in ("pair", "count", "best"))
        links = texts.column("links").to_pylist()
        at = np.searchsorted(pairs, np.frombuffer(b"".join(links), dtype=PAIR))
        ends = np.cumsum([0, *(len(x) // PAIR.itemsize for x in links)])
        sums = {"count_sum": count, "n_best": best.astype(np.int64)}
        new = {name: np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends]) for name, values in sums.items()} | {"n_links": np.diff(ends)}
        return pa.table([texts.column("kept"), *(pa.array(new[x], pa.int64()) if x in new else texts.column(x) for x in names)], names=out.names)

    summed = aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, out)
    return summed.select(*(F.col(f"kept.`{x}`") for x in keep), *names)
