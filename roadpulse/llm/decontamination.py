"""Benchmark decontamination by a multi-pattern search over words.

The patterns are word windows of the benchmark items. As in the Wu-Manber search, a
table tells for each block of the last few words how far the search may move on; only
where it may not move, the windows that end in this block are compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import from_texts
from roadpulse.session import cut_lineage

WINDOW_WORDS = 13
BLOCK_WORDS = 3
# Benchmark text that one broadcast search table is made of; more text takes more passes.
PASS_BYTES = 16 << 20

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def search_tables(items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS) -> list[tuple]:
    """For each length of window: the length, the block size, shifts by block, and windows by their last block."""
    windows: dict[int, dict[tuple, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[i:i + size]), set()).add(item_id)
    tables = []
    for size, patterns in windows.items():
        block = min(BLOCK_WORDS, size)
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict] = {}
        for pattern, ids in patterns.items():
            for end in range(block, size + 1):
                part = pattern[end - block:end]
                shifts[part] = min(shifts.get(part, size), size - end)
            buckets.setdefault(pattern[-block:], {})[pattern] = tuple(ids)
        tables.append((size, block, shifts, buckets))
    return tables


def find_windows(tables: list[tuple], words: list[bytes]) -> tuple[list[dict], set]:
    """The runs of words that windows cover, and the ids of the items found."""
    spans, found = [], set()
    for size, block, shifts, buckets in tables:
        end, free = size, size - block + 1
        while end <= len(words):
            part = tuple(words[end - block:end])
            shift = shifts.get(part, free)
            if shift:
                end += shift
                continue
            ids = buckets[part].get(tuple(words[end - size:end]))
            if ids:
                spans.append((end - size, end))
                found.update(ids)
            end += 1
    return merge(spans), found


def merge(spans: list[tuple[int, int]]) -> list[dict]:
    """Joins spans that touch or overlap."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def covered(spans: Column) -> Column:
    """How many words some spans cover, which may overlap."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["to"], span["end"]).alias("to"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["to"], span["start"]))).alias("words")),
        lambda seen: seen["words"])


def item_passes(benchmark: DataFrame) -> Iterator[tuple[list, bool]]:
    """The items in lists of bounded size, and whether a list is the last; at least one, which may be empty."""
    part, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        if size >= PASS_BYTES:
            yield part, False
            part, size = [], 0
        part.append((item_id, bytes(text or b"")))
        size += len(text or b"")
    yield part, True


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Which words of each document stand in a window of 13 words that a benchmark item has too.

    Takes ``text`` of ``docs`` and ``item_id, text`` of ``benchmark``. Returns one row per row of
    ``docs``: the columns ``keep``, ``n_words``, ``hit_spans`` (runs of word positions, which may
    overlap; ``covered`` counts their words) and ``item_ids`` (strings). An item of fewer
    than 13 words is one window; one without words or a null text has none. An item with a null id
    marks words, but isn't listed. A null or empty text has no words. Repeated items count once, repeated
    rows stay. Columns of ``docs`` with the names of new ones are replaced.
    """
    new = "n_words long, hit_spans array<struct<start int, end int>>, item_ids array<string>"
    keep = [name for name in keep if name not in ("n_words", "hit_spans", "item_ids")]
    out = docs.select("text", *(name for name in keep if name != "text"))
    found: list[str] = []
    for items, last in item_passes(benchmark):
        search = docs.sparkSession.sparkContext.broadcast(search_tables(items))

        def scan(texts: list[bytes | None], search=search) -> dict:
            words = [words_of(text) for text in texts]
            hits = [find_windows(search.value, x) for x in words]
            return {"n_words": [len(x) for x in words], "hit_spans": [spans for spans, _ in hits],
                    "item_ids": [sorted(x for x in ids if x is not None) for _, ids in hits]}

        out = from_texts(out, scan, new, [*keep, *found, *([] if last or "text" in keep else ["text"])])
        if found:
            out = (out.withColumn("hit_spans", F.concat("hit_spans", "known_spans"))
                   .withColumn("item_ids", F.array_union("item_ids", "known_ids")).drop(*found))
        if not last:
            found = ["known_spans", "known_ids"]
            out = cut_lineage(out.withColumnsRenamed(dict(zip(("hit_spans", "item_ids"), found))), "benchmark-pass")
    return out
