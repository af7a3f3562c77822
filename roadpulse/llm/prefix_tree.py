"""Prefix tree of conversations: which of them begin alike, and how many tokens sharing these beginnings saves.

Each turn has a fixed-width id, and a conversation's key is its ids one after the other. Different keys are dealt out by range, so that no
beginning, however common, has to fit into one task: each task builds a radix tree of its range and measures the nodes that
stand at whole turns. A node that reaches over several ranges gets a part of its counts from each. All measures are sums in which each node
and each end of a conversation is counted by one range only, so the parts add up exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.radix_tree import Node, insert, shared_length
from roadpulse.session import cut_lineage, ensure_checkpoint_dir, written

ID_BYTES = 16
# Turns of different conversations in a range, about; a longer conversation is a range of its own.
RANGE_TURNS = 100_000
# Ids of conversations that end alike are written down in runs of 2^14 numbers, so that equal conversations don't meet row by row.
RUN_BITS = 14

NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``: an array of ``role, text`` in order.

    Null turns come first, equal ones are ordered by role and text and all kept, null roles and texts become empty, and rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def turn_id(turn: Column) -> Column:
    """Sixteen bytes, as hex digits, that stand for a role and a text."""
    return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))


def different_keys(conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of turns: its ``key``, ``words`` of each turn, number, smallest id, and the digest of all ids."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    keys = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda x: F.regexp_count(x["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")).alias("words"))
    runs = keys.groupBy("key", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of a key follow each other, so one running digest is enough."""
        open_key, row, digest = None, {}, hashlib.sha256()
        for batch in batches:
            done = []
            for run in batch.to_pylist():
                if run["key"] == open_key:
                    digest.update(b",")
                    row["n"] += run["n"]
                else:
                    if open_key is not None:
                        done.append(row | {"ends": digest.hexdigest()})
                    open_key, row, digest = run["key"], {x: run[x] for x in ("key", "words", "n", "first")}, hashlib.sha256()
                digest.update(run["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema=KEYS)
        if open_key is not None:
            yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], schema=KEYS)

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(add_up, "key binary, words array<long>, n long, first long, ends string")


KEYS = pa.schema([("key", pa.binary()), ("words", pa.list_(pa.int64())), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])


def measure_range(rows: list[dict], joined: int, goes_on: bool) -> list[tuple]:
    """The nodes of a range's tree, each with its part of the measures.

    ``rows`` are ordered by key. Their first key shares its first ``joined`` turns, and thus those nodes, with an earlier range; if it
    ``goes_on``, the next range begins with a longer conversation that starts like the last one here.
    """
    root = Node(b"")
    for i, row in enumerate(rows):
        insert(root, row["key"], i)
    # Nodes at whole turns, each after the one above it: digest of the key so far, node above, depth, and a row that passes through.
    nodes: list[list] = []
    ends: dict[int, int] = {}
    stack = [(root, b"", -1, 0, hashlib.sha256())]
    while stack:
        node, started, above, depth, digest = stack.pop()
        path = started + node.path
        if above < 0:
            nodes.append([digest.digest()[:ID_BYTES], -1, 0])
            above = 0
        whole = len(path) // ID_BYTES
        for i in range(whole):
            digest.update(path[i * ID_BYTES:(i + 1) * ID_BYTES])
            depth += 1
            nodes.append([digest.digest()[:ID_BYTES], above, depth])
            above = len(nodes) - 1
        if node.value is not None:
            ends[above] = node.value
        below = node.children.ordered()
        stack += [(child, path[whole * ID_BYTES:], above, depth, digest.copy()) for child in below]
    count = len(nodes)
    n, first, low, high = [0] * count, [None] * count, [len(rows)] * count, [-1] * count
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in range(count - 1, -1, -1):
        _, above, depth = nodes[i]
        if i in ends:
            at = ends[i]
            n[i], low[i], high[i] = n[i] + rows[at]["n"], min(low[i], at), max(high[i], at)
            first[i] = rows[at]["first"] if first[i] is None else min(first[i], rows[at]["first"])
            leaves[i] += high[i] == at and not (goes_on and at == len(rows) - 1)
        own = not (joined >= depth and low[i] == 0)
        words = rows[low[i]]["words"][depth - 1] if depth else 0
        saved[i] += (n[i] - own) * words
        if above >= 0:
            n[above] += n[i]
            first[above] = first[i] if first[above] is None else min(first[above], first[i])
            low[above], high[above] = min(low[above], low[i]), max(high[above], high[i])
            children[above] += own
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    return [(nodes[i][0], nodes[nodes[i][1]][0] if i else None, nodes[i][2], first[i], n[i], children[i], leaves[i], saved[i],
             rows[ends[i]]["ends"] if i in ends else None) for i in range(count)]


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of ``conversations`` (``conv_id, turns``, as from ``gathered``).

    A beginning is a sequence of turns, from none (the root) to a whole conversation. Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id`` (that of the beginning one turn shorter; null for the root), ``n_convs``, ``n_children`` (beginnings one turn longer),
    ``n_leaves`` (beginnings from here on that no conversation goes beyond, itself included), ``saved_tokens`` (words that need not be stored again if each beginning
    from here on is stored once) and ``ends_sha256``, a digest of the ids that end here, ascending and joined by commas. Null turns count as none, rows without ``conv_id`` are
    left out, and without conversations there are no rows. A conversation's ids have to fit into one row.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    keys = written(different_keys(conversations), "conversation-keys")
    turns = keys.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // RANGE_TURNS + 1)
    # The checkpoint keeps rows where they are: each partition holds one range in order.
    ranged = keys.repartitionByRange(ranges, "key").sortWithinPartitions("key").withColumn("range", F.spark_partition_id()).checkpoint()
    # One row for each range with rows.
    order = Window.orderBy("range")
    borders = ranged.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "range", "low", "high", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pydict({
                "range": batch.column("range"),
                "joined": pa.array([-1 if x["before"] is None else shared_length(x["before"], x["low"]) // ID_BYTES for x in rows], pa.int64()),
                "goes_on": pa.array([x["after"] is not None and x["after"].startswith(x["high"]) for x in rows], pa.bool_())})

    joins = borders.mapInArrow(compare, "range int, joined long, goes_on boolean")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            found = measure_range(rows, rows[0]["joined"], rows[0]["goes_on"])
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), OUT.types)], schema=OUT)

    parts = ranged.join(F.broadcast(joins), "range").select("key", "words", "n", "first", "ends", "joined", "goes_on").mapInArrow(measure, NODES)
    nodes = cut_lineage(parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256")), "conversation-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


OUT = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((x, pa.int64()) for x in (
    "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])
