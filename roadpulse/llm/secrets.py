"""Secrets in texts: fixed patterns, and random-looking strings told by character Markov models.

Everything here is DataFrame expressions. Two tables of character transitions are counted, one from strings
known to be random (the values the fixed patterns find) and one from ordinary identifiers. A string is
taken for a secret if the first model makes it likelier than the second.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kinds of fixed patterns, in order, and what a match must have to count.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
ASSIGNED_CHARS = 8
# Strings that the models judge: long enough for a clear verdict.
IDENTIFIER = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
# Mean log-likelihood ratio per transition (natural logarithm) from which on a string counts as random.
THRESHOLD = 0.3
ALPHABET = 128
REPLACEMENT = "[secret]"


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def placed(text: Column, pattern: str, found: Column, kind: str, order: int) -> Column:
    """The matches ``found`` with their places in the text: start, order of the kind, end, kind, value."""
    gaps = F.split(text, pattern, -1)
    walk = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, rank int, end int, kind string, value string>>").alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("rank"),
                (seen["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                F.lit(kind).alias("kind"), x["value"].alias("value")))).alias("spans")),
        lambda seen: seen["spans"])
    return F.when(F.size(found) > 0, walk).otherwise(F.array().cast("array<struct<start int, rank int, end int, kind string, value string>>"))


def with_matches(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (the columns ``keep``), ``whole`` (the text, empty for null) and the raw matches of each kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in keep)).alias("kept"), text.alias("whole"))
    return found.select("kept", "whole", *(matches(F.col("whole"), p).alias(kind) for kind, p in PATTERNS.items()),
                        matches(F.col("whole"), IDENTIFIER).alias("identifiers"))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value, random`` to train from: what the fixed patterns find, and identifiers without a digit."""
    found = with_matches(docs, [])
    assigned = F.transform("assign", lambda x: F.regexp_extract(x, PATTERNS["assign"], 2))
    secret = F.concat(F.filter(assigned, lambda x: F.length(x) >= ASSIGNED_CHARS), "access", "hex")
    ordinary = F.filter("identifiers", lambda x: ~x.rlike("[0-9]"))
    return found.select(F.explode(F.concat(
        F.transform(secret, lambda x: F.struct(x.alias("value"), F.lit(True).alias("random"))),
        F.transform(ordinary, lambda x: F.struct(x.alias("value"), F.lit(False).alias("random"))))).alias("x")).select("x.*")


def transitions(value: Column) -> Column:
    """A number for each two neighbouring characters. The value is cut up once, as reaching into a string starts at its first character."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.zip_with(F.slice(codes, F.lit(1), F.length(value) - 1), F.slice(codes, F.lit(2), F.length(value) - 1), lambda a, b: a * ALPHABET + b)


def train_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of ASCII characters.

    ``labelled`` has ``value`` and ``random``; nulls, values under two characters and other characters are left out.
    Transitions are smoothed by one count each, so no samples mean ratios of zero.
    """
    usable = labelled.where(r"value rlike '^[\\x00-\\x7F]{2,}$' and random is not null")
    steps = usable.select("random", F.explode(transitions(F.col("value"))).alias("step"))
    counts = {(x["random"], x["step"]): x["count"] for x in steps.groupBy("random", "step").count().collect()}
    model = {}
    for label in (True, False):
        for a in range(ALPHABET):
            row = [counts.get((label, a * ALPHABET + b), 0) + 1 for b in range(ALPHABET)]
            for b, count in enumerate(row):
                model[label, a * ALPHABET + b] = math.log(count / sum(row))
    return [model[True, i] - model[False, i] for i in range(ALPHABET * ALPHABET)]


def find_secrets(docs: DataFrame, ratios: list[float], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row and its ``secrets``, in order of their start.

    ``secrets`` is an array of ``start, rank, end, kind, value``, in code points, end exclusive. Fixed patterns are
    the kinds ``assign``, ``access`` and ``hex``, which may overlap one another; kind ``random`` holds strings that the
    models add beside them. A null or empty text has none. A column named ``secrets`` is replaced.
    """
    keep = [name for name in keep if name != "secrets"]
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    found, text = with_matches(docs, keep), F.col("whole")
    spans = [placed(text, PATTERNS[kind], F.col(kind), kind, i) for i, kind in enumerate(PATTERNS)]
    spans[0] = F.filter(spans[0], lambda x: F.length(F.regexp_extract(x["value"], PATTERNS["assign"], 2)) >= ASSIGNED_CHARS)
    ratio = lambda x: F.aggregate(transitions(x), F.lit(0.0), lambda total, step: total + F.get(table, step))
    likely = F.exists("identifiers", lambda x: ratio(x) > THRESHOLD * (F.length(x) - 1))
    found = found.select("kept", "whole", F.concat(*spans).alias("base"), F.when(likely, F.col("identifiers")).otherwise(
        F.array().cast("array<string>")).alias("identifiers"))
    added = F.filter(placed(text, IDENTIFIER, F.col("identifiers"), RANDOM, len(PATTERNS)), lambda x: (
        ratio(x["value"]) > THRESHOLD * (F.length(x["value"]) - 1))
        & ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return found.select("kept", F.array_sort(F.concat("base", added)).alias("secrets")).select(
        *(F.col(f"kept.`{name}`") for name in keep), "secrets")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    walk = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda seen, x: F.struct(
            F.greatest(seen["at"], x["end"]).alias("at"),
            F.when((x["start"] < seen["at"]), seen["out"]).otherwise(F.concat(
                seen["out"], F.substr(text, seen["at"] + 1, x["start"] - seen["at"]), F.lit(REPLACEMENT))).alias("out")),
        lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1)))
    return F.when(F.size(secrets) > 0, walk).otherwise(text)
