"""Rules for URLs, kept in cascades of Bloom filters.

A Bloom filter of the listed keys also lets some others through. As all keys that the corpus can ask for are known,
a second filter can hold just those, a third the listed keys that the second lets through, and so on until
a level makes no mistake. The cascade then gives exact answers for this corpus, is a small part of the
list's size, and needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.hashing import mix
from roadpulse.session import cut_lineage

BITS_PER_KEY = 12
PROBES = 4


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in lower case (A-Z)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that would fit, longest first: each parent domain with each start of the path of a length in use."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path)),
        lambda n: F.struct((-F.length(domain) - n).alias("rank"), (-F.length(domain)).alias("domain"),
                           F.concat(domain, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(F.when(host != "", keys).otherwise(F.slice(keys, 1, 0))), lambda x: x["key"])


def slots(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    member = mix(keys.view(np.uint64) + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    step = (member >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (member + np.uint64(i) * step) % np.uint64(bits)


def passes(bloom: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    """Which keys a level lets through."""
    found = np.ones(len(keys), dtype=bool)
    for slot in slots(keys, level, 8 * len(bloom)):
        found &= (bloom[slot // 8] >> (slot % 8).astype(np.uint8)) & 1 == 1
    return found


def build_filters(keys: DataFrame, level: int) -> dict[str, np.ndarray]:
    """One filter for each ``list`` of distinct ``key`` hashes. Bits are set by word of 64, so that Spark merges them before they come together."""
    sizes = {row["list"]: -(-row["count"] * BITS_PER_KEY // 64) + 1 for row in keys.groupBy("list").count().collect()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, hashes = np.array(batch.column("list").to_pylist()), batch.column("key").to_numpy()
            for name, size in sizes.items():
                for slot in slots(hashes[lists == name], level, 64 * size):
                    yield pa.record_batch({"list": pa.array([name] * len(slot), pa.string()), "word": pa.array((slot // np.uint64(64)).astype(np.int64)),
                                           "bits": pa.array((np.uint64(1) << (slot % np.uint64(64))).view(np.int64))})

    blooms = {name: np.zeros(size, dtype=np.int64) for name, size in sizes.items()}
    if blooms:
        words = keys.mapInArrow(fill, "list string, word long, bits long").groupBy("list", "word").agg(F.bit_or("bits").alias("bits")).toPandas()
        for name, found in words.groupby("list"):
            blooms[name][found["word"]] = found["bits"]
    return {name: bloom.view(np.uint8) for name, bloom in blooms.items()}


def build_cascades(listed: DataFrame, universe: DataFrame) -> dict[str, list[np.ndarray]]:
    """For each ``list`` of ``listed``: filters that tell its ``key`` hashes from all others of ``universe``. All rows are distinct."""
    names = sorted(row["list"] for row in listed.select("list").distinct().collect())
    cascades: dict[str, list[np.ndarray]] = {name: [] for name in names}
    inside, outside = listed, universe.select(F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("list"), "key")
    level = 0
    while blooms := build_filters(inside, level):
        for name, bloom in blooms.items():
            cascades[name].append(bloom)

        def let_through(batches: Iterator[pa.RecordBatch], blooms=blooms, level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists, hashes = np.array(batch.column("list").to_pylist()), batch.column("key").to_numpy()
                stays = np.zeros(len(hashes), dtype=bool)
                for name, bloom in blooms.items():
                    stays[lists == name] = passes(bloom, hashes[lists == name], level)
                yield batch.filter(pa.array(stays))

        left = outside.mapInArrow(let_through, "list string, key long")
        if level == 0:
            left = left.join(listed, ["list", "key"], "left_anti")
        inside, outside = cut_lineage(left, "let-through"), inside
        level += 1
    return cascades


def is_listed(cascade: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The first level that stops a key decides: even levels hold listed keys, odd ones the others."""
    answer, left = np.full(len(keys), len(cascade) % 2 == 1), np.arange(len(keys))
    for level, bloom in enumerate(cascade):
        stays = passes(bloom, keys[left], level)
        answer[left[~stays]] = level % 2 == 1
        left = left[stays]
    return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each page and ``host, path, rule, verdict`` for its ``url``.

    ``rules`` are ``(verdict, host, path)`` with verdicts ``allow`` and ``block``. A rule fits its host and all subdomains where the
    URL's path starts with the rule's; the longest fitting rule wins, of equally long ones that with the longer host. Without a rule,
    ``rule`` is null and the page is allowed, as no list has it. Null URLs, and those without ``://``, have an
    empty host and path. Columns with the names of new ones are replaced.
    """
    spark: SparkSession = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules})
    keep = [name for name in keep if name not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in keep)).alias("kept"),
                        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("keys", keys_of(F.col("host"), F.col("path"), lengths or [0]))
    rows = rows.withColumn("hashes", F.transform("keys", lambda x: F.xxhash64(x)))
    universe = rows.select(F.explode("hashes").alias("key")).distinct()
    table = spark.createDataFrame(rules or [], "verdict string, host string, path string").withColumn("key", F.xxhash64(F.concat("host", "path")))
    listed = table.select(F.col("verdict").alias("list"), "key").distinct()
    cascades = spark.sparkContext.broadcast({"allow": [], "block": []} | build_cascades(listed, universe))
    schema = rows.select("kept", "host", "path", "keys", F.lit(0).alias("place"), F.lit("").alias("verdict")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            hashes, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            allowed, blocked = (is_listed(cascades.value[x], hashes) for x in ("allow", "block"))
            hits = np.flatnonzero(allowed | blocked)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            first = np.append(hits, len(hashes))[np.searchsorted(hits, starts)]
            found = first < ends
            yield pa.RecordBatch.from_arrays([
                *(batch.column(x) for x in ("kept", "host", "path", "keys")), pa.array(np.where(found, first - starts, -1).astype(np.int32)),
                pa.array(["block" if hit and blocked[at] else "allow" for hit, at in zip(found, first)], pa.string())], names=schema.names)

    return rows.mapInArrow(judge, schema).select(
        *(F.col(f"kept.`{x}`") for x in keep), "host", "path",
        F.when(F.col("place") >= 0, F.get("keys", F.col("place"))).alias("rule"), "verdict")
