"""Removal of passages that a corpus repeats.

Two windows of 20 words are the same passage if their hashes are equal; no suffixes are sorted and no tree is built. Each window
is first filed under a ten-word sequence near its start (always the same one for the same 20 words). Where that occurs only once, the
window can't repeat and is dropped. The others are divided by the hash of their 20 words into groups that fit in
memory, one or more per task, where all but the first place of each passage are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import chunks, hash_words, ngrams, room

PASSAGE_WORDS = 20
PREFIX_WORDS = 10
BLOCKS = 1024
# Size of the broadcast table of prefixes that occur twice: 2 ** 28 bits, 32 MB. Prefixes that share a bit only cost
# time, as the groups compare whole passages.
TABLE_BITS = 28
NO_ID = -2**63

SUFFIXES = "block long, batch long, passages binary, places binary, repeats binary, doc_ids array<long>, tags array<long>"
PLACE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("owner", "<u2")])
REPEAT = np.dtype([("start", "<i4"), ("owner", "<u2")])


def prefixes(words: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix of 20 words or more, and the position of the ten-word sequence that it is filed under."""
    grams = ngrams(words, PREFIX_WORDS)
    count = PASSAGE_WORDS - PREFIX_WORDS + 1
    if len(grams) < count:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    lowest, at = grams[:len(grams) - count + 1].copy(), np.arange(len(grams) - count + 1)
    for i in range(1, count):
        later = grams[i:i + len(lowest)]
        less = later < lowest
        lowest[less], at[less] = later[less], np.flatnonzero(less) + i
    starts = np.flatnonzero(left[:len(lowest)] >= PASSAGE_WORDS)
    return starts, at[starts]


def slots_of(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (ngrams(words, PREFIX_WORDS)[at] >> np.uint64(64 - TABLE_BITS)).astype(np.uint32)


def _prefix_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The table slots of prefixes, by block; twice if a chunk of texts has the slot more than once."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for low, high in chunks(texts):
            words, bounds = hash_words(texts[low:high])
            _, at = prefixes(words, room(bounds)[1])
            slots, counts = np.unique(slots_of(words, np.unique(at)), return_counts=True)
            slots = np.repeat(slots, np.minimum(counts, 2))
            blocks, starts = np.unique(slots // (2**TABLE_BITS // BLOCKS), return_index=True)
            parts = zip(starts, [*starts[1:], len(slots)])
            yield pa.record_batch({"block": pa.array(blocks.astype(np.int64)), "slots": pa.array([slots[a:b].tobytes() for a, b in parts], pa.binary())})


def _repeated_slots(table: pa.Table) -> pa.Table:
    slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), dtype=np.uint32) % (2**TABLE_BITS // BLOCKS)
    bits = np.packbits(np.bincount(slots, minlength=2**TABLE_BITS // BLOCKS) > 1, bitorder="little")
    return pa.table({"block": table.column("block")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})


def later_places(passages: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places repeat a passage of an earlier place, and the first place of each passage."""
    order = np.lexsort((places["start"], places["doc_id"], passages))
    passages, sorted_places = passages[order], places[order]
    first = np.concatenate([[True], passages[1:] != passages[:-1]]) if len(order) else np.zeros(0, dtype=bool)
    lead = sorted_places[first][np.cumsum(first) - 1]
    later = (sorted_places["doc_id"] != lead["doc_id"]) | (sorted_places["start"] != lead["start"])
    return order[later], order[~later]


def _suffixes(batches: Iterator[pa.RecordBatch], repeated) -> Iterator[pa.RecordBatch]:
    """Suffixes below prefixes that occur twice, by block of their first 20 words.

    Repeats within a chunk of texts are settled here, so a passage that a large share of all texts has sends one place a chunk.
    """
    schema = pa.schema([("block", pa.int64()), ("batch", pa.int64()), *((x, pa.binary()) for x in ("passages", "places", "repeats")),
                        ("doc_ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.int64()))])
    for batch in batches:
        texts, rows = batch.column("text").to_pylist(), batch.column("row").to_pylist()
        for low, high in chunks(texts):
            words, bounds = hash_words(texts[low:high])
            owner, left = room(bounds)
            ids = batch.column("doc_id")[low:high]
            starts, at = prefixes(words, left)
            slots = slots_of(words, at)
            starts = starts[(repeated.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1]
            passages = ngrams(words, PASSAGE_WORDS)[starts]
            places = np.zeros(len(starts), dtype=PLACE)
            places["owner"] = owner[starts]
            places["start"] = starts - bounds[owner[starts]]
            places["doc_id"] = pc.fill_null(ids, NO_ID).to_numpy()[owner[starts]]
            later, first = later_places(passages, places)
            first = first[np.argsort(passages[first], kind="stable")]
            passages, sent = passages[first], places[first]
            blocks, begins = np.unique(passages // np.uint64(2**64 // BLOCKS), return_index=True)
            parts, count = list(zip(begins, [*begins[1:], len(passages)])), len(blocks)
            yield pa.record_batch([
                pa.array([*blocks.astype(np.int64), rows[low] % BLOCKS], pa.int64()), pa.array([rows[low]] * (count + 1), pa.int64()),
                pa.array([*(passages[a:b].tobytes() for a, b in parts), None], pa.binary()),
                pa.array([*(sent[a:b].tobytes() for a, b in parts), None], pa.binary()),
                pa.array([None] * count + [places[later][["start", "owner"]].astype(REPEAT).tobytes()], pa.binary()),
                pa.array([None] * count + [ids.to_pylist()], pa.list_(pa.int64())),
                pa.array([None] * count + [batch.column("tag")[low:high].to_pylist()], pa.list_(pa.int64()))], schema=schema)


def _repeats(table: pa.Table) -> pa.Table:
    """The places of a block that repeat an earlier one, back to the batches they came from."""
    about = table.filter(pc.is_valid(table.column("repeats")))
    table = table.filter(pc.is_null(table.column("repeats")))
    if not len(table):
        return about
    found = [np.frombuffer(x, dtype=PLACE) for x in table.column("places").to_pylist()]
    places, source = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
    later, _ = later_places(np.frombuffer(b"".join(table.column("passages").to_pylist()), dtype=np.uint64), places)
    later = np.sort(later)
    ends = np.searchsorted(source[later], np.arange(len(found) + 1))
    packed = places[later][["start", "owner"]].astype(REPEAT)
    none = pa.nulls(len(table), pa.binary())
    repeats = pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.concat_tables([about, table.set_column(2, "passages", none).set_column(3, "places", none).set_column(4, "repeats", repeats)])


def _starts_by_text(table: pa.Table) -> pa.Table:
    """For each text of a batch with repeats: where they start."""
    about = table.filter(pc.is_valid(table.column("doc_ids")))
    repeats = np.frombuffer(b"".join(table.column("repeats").to_pylist()), dtype=REPEAT)
    repeats = repeats[np.lexsort((repeats["start"], repeats["owner"]))]
    owners, begins = np.unique(repeats["owner"], return_index=True)
    ids, tags = about.column("doc_ids")[0].as_py(), about.column("tags")[0].as_py()
    return pa.table({
        "id": pa.array([NO_ID if ids[i] is None else ids[i] for i in owners], pa.int64()), "tag": pa.array([tags[i] for i in owners], pa.int64()),
        "starts": pa.array([repeats["start"][a:b] for a, b in zip(begins, [*begins[1:], len(repeats)])], pa.list_(pa.int32()))})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without the words of any 20-word window that also starts earlier in the corpus.

    Takes ``doc_id`` and ``text``. Earlier means a smaller id, or the same id and an earlier word; a null id comes first. Windows
    are judged on the input. Returns one row per row of ``docs``: ``doc_id, n_words, n_removed`` and ``kept``, the
    remaining words joined by single spaces, empty for a null or blank text. Rows that repeat both id and text count as one
    document and stay alike.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.xxhash64(text).alias("tag"))
    table = np.zeros(2**TABLE_BITS // 8, dtype=np.uint8)
    part = len(table) // BLOCKS
    slots = rows.select("text").mapInArrow(_prefix_slots, "block long, slots binary").groupBy("block")
    for block, bits in slots.applyInArrow(_repeated_slots, "block long, bits binary").toLocalIterator():
        table[block * part:(block + 1) * part] = np.frombuffer(bits, dtype=np.uint8)
    repeated = docs.sparkSession.sparkContext.broadcast(table)
    suffixes = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda batches: _suffixes(batches, repeated), SUFFIXES)
    starts = (suffixes.groupBy("block").applyInArrow(_repeats, SUFFIXES)
              .groupBy("batch").applyInArrow(_starts_by_text, "id long, tag long, starts array<int>").dropDuplicates(["id", "tag"]))
    marked = rows.withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))).join(starts, ["id", "tag"], "left")
    return marked.select("doc_id", "text", "starts").mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            words, out, at = (text or b"").split(), [], 0
            for start in starts or []:
                out += words[at:start]
                at = max(at, start + PASSAGE_WORDS)
            out += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(out))
            kept.append(b" ".join(out))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})
