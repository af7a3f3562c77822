"""Language-model scores from a log-frequency Bloom filter.

The filter holds quantised counts of word pairs: a pair seen about ``GROWTH ** q`` times is stored as the
members ``(pair, 1) ... (pair, q)``. A count is read back by probing for one member after the other until one is
missing. Each pair's hash names a block of the filter. The task that adds up the counts of a block fills it, with the same
number of bits for each member however many there are, and answers what the scored texts ask of it. So
no task holds the whole filter. Counts of single words are looked up in the same way, but exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import chunks, hash_words, mix
from roadpulse.session import written

GROWTH = 1.3
PROBES = 3
BITS_PER_MEMBER = 16
# Weight of the pair's relative frequency against that of the single word.
PAIR_WEIGHT = 0.2
END = np.uint64(0xE7037ED1A0B428DB)
BLOCKS = 1024

# A pair is told by the bits that name its block and so many bytes; a word by all 64 bits of its hash.
PAIR_BYTES = 5
PAIR_SHIFT = np.uint64(64 - 8 * PAIR_BYTES - (BLOCKS.bit_length() - 1))

TEXTS = "doc_id long, text binary, trained boolean, row long, batch long"
ENTRIES = "block int, batch long, first long, single boolean, keys binary, counts binary"
ANSWERS = "batch long, first long, block int, single boolean, found binary, tokens long, n long"
SCORES = "doc_id long, n_tokens long, n_known long, logs double, score double"


def with_ends(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of lower-cased texts, each closed by an end token, and where each text begins."""
    words, bounds = hash_words([text and text.lower() for text in texts])
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pairs_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it; a text's first follows an end token."""
    before = np.concatenate([[END], tokens[:-1]])
    before[bounds[:-1]] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def by_block(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of sorted keys that belong to the same block."""
    blocks, starts = np.unique(keys // np.uint64(2**64 // BLOCKS), return_index=True)
    for block, low, high in zip(blocks, starts, [*starts[1:], len(keys)]):
        yield int(block), slice(low, high)


def packed(keys: np.ndarray, single: bool) -> bytes:
    """Keys of one block as bytes."""
    return keys.tobytes() if single else (keys >> PAIR_SHIFT).view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def unpacked(data: bytes, single: bool) -> np.ndarray:
    if single:
        return np.frombuffer(data, dtype=np.uint64)
    wide = np.zeros((len(data) // PAIR_BYTES, 8), dtype=np.uint8)
    wide[:, :PAIR_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, PAIR_BYTES)
    return wide.view(np.uint64).ravel()


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts, but for those that add up to 0."""
    if not len(keys):
        return keys, counts.astype(np.int64)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    sums = np.add.reduceat(counts[order].astype(np.int64), starts)
    return keys[order][starts][sums > 0], sums[sums > 0]


def levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for one use, one more for each growth by 1.3."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(GROWTH) + 1e-9).astype(np.int64)


def slots(keys: np.ndarray, level: np.ndarray | int, block_bits: int) -> Iterator[np.ndarray]:
    """The bits, within their block, that stand for the members ``(key, level)``."""
    member = mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    step = (member >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (member + np.uint64(i) * step) % np.uint64(block_bits)


def fill_block(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a block that holds these n-grams."""
    quantised = levels(counts)
    bits = np.zeros(max(1, int(quantised.sum())) * BITS_PER_MEMBER, dtype=bool)
    for level in range(1, int(quantised.max(initial=0)) + 1):
        for slot in slots(keys[quantised >= level], level, len(bits)):
            bits[slot] = True
    return bits


def read_levels(bits: np.ndarray, keys: np.ndarray, highest: int) -> np.ndarray:
    """Quantised counts of n-grams as a block has them, 0 for none; ``highest`` is the largest one stored."""
    found, left = np.zeros(len(keys), dtype=np.uint8), np.arange(len(keys))
    for level in range(1, highest + 1):
        left = left[np.logical_and.reduce([bits[slot] for slot in slots(keys[left], level, len(bits))])]
        found[left] = level
    return found


def find_counts(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Exact counts from sorted keys; 0 for those not among them."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts texts into batches of bounded size, named by their first row."""
    for batch in batches:
        for low, high in chunks(batch.column("text").to_pylist()):
            part = batch.slice(low, high - low)
            name = pa.array([part.column("row")[0].as_py()] * len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns, name], names=[*part.schema.names, "batch"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and word pairs of a batch of texts, by block, with their counts in its training texts.

    A batch that is read in several parts has entries for each of them, named by its ``first`` row.
    """
    for table in batches:
        texts, names = table.column("text").to_pylist(), table.column("batch").to_numpy()
        trained = np.array(table.column("trained").to_pylist(), dtype=bool)
        starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else []
        for low, high in zip(starts, [*starts[1:], len(names)]):
            tokens, bounds = with_ends(texts[low:high])
            counted = np.repeat(trained[low:high], np.diff(bounds))
            for single, grams in ((True, tokens), (False, pairs_of(tokens, bounds))):
                keys, place = np.unique(grams, return_inverse=True)
                counts = np.bincount(place[counted], minlength=len(keys)).astype(np.uint32)
                rows = list(by_block(keys))
                yield pa.record_batch({
                    "block": pa.array([block for block, _ in rows], pa.int32()), "batch": pa.array([names[low]] * len(rows), pa.int64()),
                    "first": pa.array([table.column("row")[int(low)].as_py()] * len(rows), pa.int64()), "single": [single] * len(rows),
                    "keys": pa.array([packed(keys[x], single) for _, x in rows], pa.binary()),
                    "counts": pa.array([counts[x].tobytes() for _, x in rows], pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    """Exact counts of the words of a block and quantised ones of its pairs, and one row with the sums of its words.

    Entries without a batch only add to the counts.
    """
    parts, sums = [], {}
    for single in (True, False):
        entries = table.filter(pc.equal(table.column("single"), single))
        keys, counts = total(unpacked(b"".join(entries.column("keys").to_pylist()), single),
                             np.frombuffer(b"".join(entries.column("counts").to_pylist()), dtype=np.uint32))
        asked = entries.filter(pc.is_valid(entries.column("batch")))
        lengths = [len(x) // 4 for x in asked.column("counts").to_pylist()]
        wanted = unpacked(b"".join(asked.column("keys").to_pylist()), single)
        if single:
            found = find_counts(keys, counts, wanted)
            sums = {"tokens": int(counts.sum()), "n": len(keys)}
        else:
            found = read_levels(fill_block(keys, counts), wanted, int(levels(counts).max(initial=0)))
        ends, none = np.cumsum(lengths, dtype=np.int64), pa.nulls(len(asked), pa.int64())
        parts.append(pa.table({
            **{name: asked.column(name) for name in ("batch", "first", "block", "single")},
            "found": pa.array([found[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary()), "tokens": none, "n": none}))
    return pa.concat_tables([*parts, pa.Table.from_pylist([sums], schema=parts[0].schema)])


def _score(texts: pa.Table, answers: pa.Table, norm: float) -> pa.Table:
    """Scores of the texts of a batch from the counts of its words and word pairs."""
    texts, answers = texts.sort_by("row"), answers.sort_by("block")
    found: dict[tuple[int, bool], list[bytes]] = {}
    for first, single, counts in zip(*(answers.column(name).to_pylist() for name in ("first", "single", "found"))):
        found.setdefault((first, single), []).append(counts)
    firsts = sorted({first for first, _ in found})
    starts = np.searchsorted(texts.column("row").to_numpy(), firsts)
    parts = []
    for first, low, high in zip(firsts, starts, [*starts[1:], len(texts)]):
        tokens, bounds = with_ends(texts.column("text")[int(low):int(high)].to_pylist())
        exact = np.frombuffer(b"".join(found[first, True]), dtype=np.int64)[np.unique(tokens, return_inverse=True)[1]]
        level = np.frombuffer(b"".join(found[first, False]), dtype=np.uint8)[np.unique(pairs_of(tokens, bounds), return_inverse=True)[1]]
        pairs = np.where(level < 2, level, GROWTH ** (level - 0.5))
        before = np.concatenate([[0], exact[:-1]])
        before[bounds[:-1]] = exact[bounds[1] - 1]
        chance = PAIR_WEIGHT * np.minimum(1, pairs / np.maximum(before, 1)) + (1 - PAIR_WEIGHT) * (exact + 0.5) / 10 ** norm
        parts.append(pa.table({
            "doc_id": texts.column("doc_id")[int(low):int(high)], "n_tokens": np.diff(bounds).astype(np.int64),
            "n_known": np.add.reduceat((exact > 0).astype(np.int64), bounds[:-1]),
            "logs": np.add.reduceat(np.log10(exact + 0.5), bounds[:-1]),
            "score": np.add.reduceat(np.log10(np.minimum(1, chance)), bounds[:-1])}))
    return pa.concat_tables(parts)


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model of ``training``, and under exact word counts.

    ``docs`` has ``doc_id`` and ``text``. ``training`` is another table with ``text``, or a condition for the rows of
    ``docs`` to train on, which moves less data. Words are lower-cased (A-Z) and split at ASCII white
    space; each text ends with an end token, so a null or empty one is that token alone. Returns for each row of
    ``docs``: ``doc_id, n_tokens, n_known`` (seen in training), ``train_tokens, base_score`` (exact counts
    with half a count added) and ``score`` (the model's: word pairs mixed with single words). Without training texts
    all tokens are unknown. Repeated rows stay, and repeated training rows count again.
    """
    def numbered(table: DataFrame, doc_id: Column, trained: Column) -> DataFrame:
        return table.select(
            doc_id.cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"),
            F.coalesce(trained, F.lit(False)).alias("trained"), F.monotonically_increasing_id().alias("row")).mapInArrow(_number, TEXTS)

    apart = isinstance(training, DataFrame)
    texts = written(numbered(docs, F.col("doc_id"), F.lit(False) if apart else training), "texts")
    entries = texts.mapInArrow(_entries, ENTRIES)
    if apart:
        others = numbered(training, F.lit(None), F.lit(True)).mapInArrow(_entries, ENTRIES)
        entries = entries.unionByName(others.withColumn("batch", F.lit(None).cast("long")))
    answers = written(entries.groupBy("block").applyInArrow(_answer, ANSWERS), "ngram-counts")
    n_tokens, n_words = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("n")).first())
    norm = float(np.log10(n_tokens + 0.5 * (n_words + 1)))
    answers = answers.where("batch is not null").select("batch", "first", "block", "single", "found")
    scored = texts.select("doc_id", "text", "row", "batch").groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        lambda texts, answers: _score(texts, answers, norm), SCORES)
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * norm).alias("base_score"), "score")
