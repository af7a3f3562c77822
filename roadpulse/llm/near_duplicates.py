"""Exact Jaccard join of documents on word shingles.

Documents and shingles form a sparse 0/1 matrix; the overlap of two documents
is an entry of its product with its own transpose. The matrix is cut into
blocks of columns (shingles), one group of tasks each. A column with a single
entry adds to no overlap and is dropped there; a document that keeps fewer
columns than the size bound of a link asks for can't have one and is dropped
too. For the rest, the product is only evaluated for pairs of rows that share
one of their rarest columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.hashing import chunks, hash_words, mix, ngrams, positions, room
from roadpulse.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
# A shingle is told by 50 bits, of which at least ten name its block; higher bits rank it by how many documents have it.
GRAM_BITS = 50
ENTRY_BYTES = 5

ENTRIES = ("block long, batch long, grams binary, owners binary, "
           "doc_ids array<long>, sizes array<long>, keys array<long>")
SPARSE_ROWS = "doc_id long, n_shingles long, key long, grams array<long>"


def shingles(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of lower-cased texts, with repeats, and the index of the text of each.

    A text of fewer than ``size`` words, but not none, has its whole sequence as one shingle.
    """
    words, bounds = hash_words([text and text.lower() for text in texts])
    owner, left = room(bounds)
    full = left[:max(0, len(words) - size + 1)] >= size
    grams, owners = [ngrams(words, size)[full]], [owner[:len(full)][full]]
    counts = np.diff(bounds)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        grams.append(mix(ngrams(words[bounds[i]:bounds[i + 1]], counts[i]) + np.uint64(counts[i])))
        owners.append([i])
    grams, owners = np.concatenate(grams), np.concatenate(owners).astype(np.uint16)
    order = np.argsort(owners, kind="stable")
    return grams[order] >> np.uint64(64 - GRAM_BITS), owners[order]


def _matrix_entries(batches: Iterator[pa.RecordBatch], block_bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct (shingle, document) entries by block of columns, and one row on the documents of a batch.

    Copies within a batch send their entries once, so that a text copied into a large share of all rows
    makes no large column.
    """
    schema = pa.schema([("block", pa.int64()), ("batch", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary()),
                        *((name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes", "keys"))])
    for batch in batches:
        texts, rows = batch.column("text").to_pylist(), batch.column("row").to_pylist()
        for low, high in chunks(texts):
            grams, owners = shingles(texts[low:high])
            order = np.argsort(grams, kind="stable")
            grams, owners = grams[order], owners[order]
            new = np.ones(len(grams), dtype=bool)
            new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
            grams, owners = grams[new], owners[new]
            sizes = np.bincount(owners, minlength=high - low)
            keys = np.zeros(high - low, dtype=np.uint64)
            by_text = np.argsort(owners, kind="stable")
            if len(grams):
                keys[sizes > 0] = np.add.reduceat(mix(grams + np.uint64(1))[by_text], positions(sizes[sizes > 0]))
            first = np.zeros(high - low, dtype=bool)
            first[np.unique(keys, return_index=True)[1]] = True
            grams, owners = grams[first[owners]], owners[first[owners]]
            inside = GRAM_BITS - block_bits
            blocks, starts = np.unique(grams >> np.uint64(inside), return_index=True)
            packed = (grams & np.uint64((1 << inside) - 1)).view(np.uint8).reshape(-1, 8)[:, :ENTRY_BYTES]
            ends = [*starts[1:], len(grams)]
            count = len(blocks)
            yield pa.record_batch([
                pa.array([*blocks.astype(np.int64), rows[low] % (1 << block_bits)], pa.int64()),
                pa.array([rows[low]] * (count + 1), pa.int64()),
                pa.array([*(packed[a:b].tobytes() for a, b in zip(starts, ends)), None], pa.binary()),
                pa.array([*(owners[a:b].tobytes() for a, b in zip(starts, ends)), None], pa.binary()),
                pa.array([None] * count + [batch.column("doc_id")[low:high].to_pylist()], pa.list_(pa.int64())),
                pa.array([None] * count + [sizes], pa.list_(pa.int64())),
                pa.array([None] * count + [keys.view(np.int64)], pa.list_(pa.int64())),
            ], schema=schema)


def _shared_columns(table: pa.Table, block_bits: int) -> pa.Table:
    """Of one block, the entries of columns that several rows have, back to the batches they came from.

    A shingle gets the logarithm of its column's length as its upper bits, so that rare ones sort first.
    """
    about = table.filter(pc.is_null(table.column("grams")))
    table = table.filter(pc.is_valid(table.column("grams")))
    if not len(table):
        return about
    packed = [np.frombuffer(x, dtype=np.uint8).reshape(-1, ENTRY_BYTES) for x in table.column("grams").to_pylist()]
    wide = np.zeros((sum(map(len, packed)), 8), dtype=np.uint8)
    wide[:, :ENTRY_BYTES] = np.concatenate(packed)
    grams = wide.view(np.uint64).ravel()
    owners = np.concatenate([np.frombuffer(x, dtype=np.uint16) for x in table.column("owners").to_pylist()])
    order = np.argsort(grams)
    starts = np.flatnonzero(np.concatenate([[True], grams[order][1:] != grams[order][:-1]]))
    counts = np.diff([*starts, len(grams)])
    entries = np.repeat(counts, counts)
    order, entries = order[entries > 1], entries[entries > 1]
    block = table.column("block")[0].as_py()
    rank = np.floor(np.log2(entries)).astype(np.uint64) << np.uint64(GRAM_BITS)
    grams = grams[order] | rank | np.uint64(block << (GRAM_BITS - block_bits))
    source = np.repeat(np.arange(len(packed)), [len(x) for x in packed])[order]
    by_source = np.argsort(source, kind="stable")
    grams, owners = grams[by_source], owners[order][by_source]
    ends = np.cumsum(np.bincount(source, minlength=len(packed)))
    parts = [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]
    shared = table.set_column(2, "grams", pa.array([grams[x].tobytes() for x in parts], pa.binary()))
    shared = shared.set_column(3, "owners", pa.array([owners[x].tobytes() for x in parts], pa.binary()))
    return pa.concat_tables([about, shared])


def _rows_of_batch(table: pa.Table) -> pa.Table:
    """One row per document of a batch; its shared shingles only if they suffice for a link."""
    about = table.filter(pc.is_null(table.column("grams"))).slice(0, 1)
    table = table.filter(pc.is_valid(table.column("grams")))
    sizes = np.array(about.column("sizes")[0].as_py(), dtype=np.int64)
    grams = np.frombuffer(b"".join(table.column("grams").to_pylist()), dtype=np.uint64)
    owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), dtype=np.uint16)
    order = np.lexsort((grams, owners))
    counts = np.bincount(owners, minlength=len(sizes))
    enough = (counts > 0) & (100 * counts >= PERCENT * sizes)
    grams = grams[order][enough[owners[order]]].view(np.int64)
    offsets = np.concatenate([[0], np.cumsum(counts * enough)]).astype(np.int32)
    return pa.table({
        "doc_id": pa.array(about.column("doc_ids")[0].as_py(), pa.int64()), "n_shingles": sizes,
        "key": pa.array(about.column("keys")[0].as_py(), pa.int64()),
        "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams), mask=pa.array(~enough))})


def sparse_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, key, grams`` for each row of ``docs``.

    ``key`` is the same for equal shingle sets. ``grams`` holds the shingles that other
    documents have too, rarest first; null where they are too few for any link.
    """
    spark = docs.sparkSession
    block_bits = max(10, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    entries = rows.mapInArrow(lambda batches: _matrix_entries(batches, block_bits), ENTRIES)
    shared = entries.groupBy("block").applyInArrow(lambda table: _shared_columns(table, block_bits), ENTRIES)
    return shared.groupBy("batch").applyInArrow(_rows_of_batch, SPARSE_ROWS)


def least_overlap(size: Column) -> Column:
    """Shingles that a document of ``size`` shares with any document it links to, at least."""
    return F.ceil(size * PERCENT / 100)


def named_side(table: DataFrame, side: str, shared: tuple[str, ...] = ()) -> DataFrame:
    return table.select(*(F.col(x).alias(x if x in shared else f"{x}_{side}") for x in table.columns))


def suffices(overlap: Column) -> Column:
    """Whether an overlap of this size links two rows."""
    return 100 * overlap >= PERCENT * (F.col("n_shingles_a") + F.col("n_shingles_b") - overlap)


def compared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``key_a, key_b`` with both rows and their ``overlap``."""
    return (pairs.join(named_side(rows, "a"), "key_a").join(named_side(rows, "b"), "key_b")
            .withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b"))))


def links_of(pairs: DataFrame) -> DataFrame:
    return pairs.where(suffices(F.col("overlap"))).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))


def pairs_around_hubs(members: DataFrame) -> DataFrame:
    """Pairs of rows that were compared with the same hub, are not connected yet, and could still link.

    What two rows share lies in the hub or outside it. If the hub's part suffices for a link, though one of the
    rows has none to the hub, the other is smaller than the hub. Else both have
    a shingle outside the hub in common, and one of their rarest. Neither case pairs up the copies of one original.
    """
    sides = [named_side(members, side, ("hub",)) for side in "ab"]
    apart = F.col("component_a") != F.col("component_b")
    inside = (sides[0].where("not linked_a").join(sides[1].where("n_shingles_b < hub_size_b"), "hub")
              .where(apart & suffices(F.least("overlap_a", "overlap_b"))))
    outside = members.withColumn("gram", F.explode("outside")).drop("outside")
    mixed = (outside.groupBy("hub", "gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("hub", "gram"))
    outside = outside.join(mixed, ["hub", "gram"])
    sides = [named_side(outside, side, ("hub", "gram")) for side in "ab"]
    outside = (sides[0].join(sides[1], ["hub", "gram"]).where("key_a < key_b")
               .where(apart & suffices(F.least("shared_a", "shared_b"))))
    both = [x.select(F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b")) for x in (inside, outside)]
    return both[0].unionByName(both[1]).distinct()


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of a Jaccard similarity of 0.8 or more connect.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_shingles, component_id``, the last being the smallest id of the group. Words are
    lower-cased (A-Z) and split at ASCII white space. A null or blank text has no shingles
    and is a group of its own, named by its own id. Rows that repeat an id are rows like any other.

    Equal sets are one class from the start. Of the classes that share a rare shingle, each is first
    compared with a hub: the one with the fewest shingles of its own, most likely the original. Only
    pairs that this leaves open are compared as well. So a large group of copies takes about one comparison a member.
    """
    all_rows = cut_lineage(sparse_rows(docs), "sparse-rows")
    rows = all_rows.where("grams is not null").select("key", "n_shingles", "grams").dropDuplicates(["key"])
    need = least_overlap(F.col("n_shingles"))
    prefix = F.slice("grams", 1, (F.size("grams") - need + 1).cast("int"))
    index = cut_lineage(rows.select("key", (F.col("n_shingles") - F.size("grams")).alias("own"), F.explode(prefix).alias("gram")), "prefixes")
    hubs = (index.groupBy("gram").agg(F.min(F.struct("own", "key")).alias("hub"), F.min("key").alias("low"), F.max("key").alias("high"))
            .where("low < high").select("gram", F.col("hub.key").alias("key_b")))
    pairs = index.join(hubs, "gram").where("key != key_b").select(F.col("key").alias("key_a"), "key_b").distinct()

    beyond = F.array_except("grams_a", "grams_b")
    least = F.greatest(F.lit(1), F.ceil(F.col("n_shingles_a") * PERCENT / 100) - F.col("overlap"))
    members = cut_lineage(compared(pairs, rows).select(
        F.col("key_b").alias("hub"), F.col("n_shingles_b").alias("hub_size"), F.col("key_a").alias("key"),
        F.col("n_shingles_a").alias("n_shingles"), F.size("grams_a").alias("shared"), "overlap",
        suffices(F.col("overlap")).alias("linked"),
        F.slice(beyond, 1, F.greatest(F.lit(0), F.size(beyond) - least + 1).cast("int")).alias("outside")), "compared")
    links = members.where("linked").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links)
    members = members.join(groups, members.key == groups.node, "left").withColumn("component", F.coalesce("component", "key")).drop("node")
    groups = connected_components(links.unionByName(links_of(compared(pairs_around_hubs(members), rows))))

    ids = all_rows.groupBy("key").agg(F.min("doc_id").alias("lowest")).join(groups, F.col("key") == F.col("node"), "left")
    ids = ids.select("key", "lowest", F.coalesce("component", "key").alias("component"))
    names = ids.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = ids.join(names, "component").select("key", "component_id")
    return all_rows.join(named, "key").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
