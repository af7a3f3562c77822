"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted by cell (source, language, topic). The cells' weights are raked: scaled to the target shares of
one marginal after the other until all hold. Documents are then sampled with probabilities in
proportion to their cell's factor.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shares of the tempered targets: the power of a stratum's own share. 0 would be equal shares, 1 the corpus's own.
TEMPER = 0.7
ROUNDS = 200
TOLERANCE = 1e-9


def topic(text: Column) -> Column:
    """A coarse topic from the form of a text: table, list of links, numbers or prose."""
    size = F.length(text)
    return (F.when(F.regexp_count(text, F.lit(r"\|")) * 40 > size, "table")
            .when(F.regexp_count(text, F.lit("://")) * 400 > size, "links")
            .when(F.regexp_count(text, F.lit("[0-9]")) * 20 > size, "numbers")
            .when(size < 500, "short prose").otherwise("prose"))


def tempered(tokens: dict[str, float], power: float = TEMPER) -> dict[str, float]:
    """Target shares that lift small strata: each one's share to a power, made to add up to one."""
    raised = {name: count ** power for name, count in tokens.items() if count > 0}
    return {name: x / sum(raised.values()) for name, x in raised.items()}


def rake(cells: dict[tuple[str, ...], float], targets: list[dict[str, float]]) -> dict[tuple[str, ...], float]:
    """The factor of each cell by which the token shares of all marginals meet their targets.

    A target for a stratum without tokens can't be met and is spread over the others; a stratum without a
    target gets none.
    """
    filled = [cell for cell, count in cells.items() if count > 0]
    tokens, factors = np.array([cells[cell] for cell in filled]), np.ones(len(filled))
    axes = []
    for axis, target in enumerate(targets):
        places = {name: i for i, name in enumerate(dict.fromkeys(cell[axis] for cell in filled))}
        axes.append((np.array([places[cell[axis]] for cell in filled], dtype=np.int64), np.array([target.get(name, 0.0) for name in places])))
    for _ in range(ROUNDS if filled else 0):
        worst = 0.0
        for place, target in axes:
            sums = np.bincount(place, factors * tokens, len(target))
            total = target[sums > 0].sum() or 1.0
            scale = np.divide(target / total, sums, out=np.zeros(len(sums)), where=sums > 0)
            worst = max(worst, np.abs(scale * sums.sum() - 1)[target > 0].max(initial=0.0))
            factors = factors * scale[place]
        if worst < TOLERANCE:
            break
    return dict(zip(filled, factors.tolist()))


def sample_to_targets(docs: DataFrame, keep: list[str], fraction: float = 0.5,
                      targets: list[dict[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Samples about ``fraction`` of all tokens so that sources, languages and topics get their target shares.

    Takes ``doc_id, text, source, lang``. Returns the sampled rows: the columns ``keep``, ``stratum_source,
    stratum_lang, stratum_topic``, ``n_tokens`` (words) and ``probability``, with which the row was kept.
    ``targets`` maps, for each of the three marginals, strata to shares; by default each
    stratum's own share is tempered. Each source and language is a stratum of its own; nulls are one named ``(none)``.
    Documents without words never add to a share and have the
    probability of their cell, or ``fraction`` where it has no words. No cell has a probability over one: where
    a target asks for more tokens than there are, all of them stay and the share falls short.
    The choice depends on ``doc_id``, text and ``seed`` only, so repeated rows stay or go together.
    """
    names = ["stratum_source", "stratum_lang", "stratum_topic"]
    new = [*names, "n_tokens", "probability"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in keep if x not in new)).alias("kept"),
        F.coalesce(F.col("source").cast("string"), F.lit("(none)")).alias(names[0]),
        F.coalesce(F.col("lang").cast("string"), F.lit("(none)")).alias(names[1]), topic(text).alias(names[2]),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
        (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("chance"))
    counted = rows.groupBy(*names).agg(F.sum("n_tokens").alias("n")).collect()
    cells = {tuple(x[name] for name in names): float(x["n"]) for x in counted}
    if targets is None:
        targets = []
        for axis in range(len(names)):
            sums: dict[str, float] = defaultdict(float)
            for cell, tokens in cells.items():
                sums[cell[axis]] += tokens
            targets.append(tempered(sums))
    probabilities = scaled(cells, rake(cells, targets), fraction)
    table = docs.sparkSession.createDataFrame(
        [(*cell, float(probabilities.get(cell, fraction))) for cell in cells], [*names, "probability"]
    ) if cells else docs.sparkSession.createDataFrame([], ", ".join(f"{x} string" for x in names) + ", probability double")
    chosen = rows.join(table, names).where("chance < probability")
    return chosen.select(*(F.col(f"kept.`{x}`") for x in keep if x not in new), *new)


def scaled(cells: dict[tuple, float], factors: dict[tuple, float], fraction: float) -> dict[tuple, float]:
    """Probabilities in proportion to the factors, one at most, that keep ``fraction`` of all tokens where they can."""
    wanted, low, high = fraction * sum(cells.values()), 0.0, 1.0
    tokens, factor = np.array([cells[cell] for cell in factors]), np.array(list(factors.values()))
    kept = lambda scale: float((tokens * np.minimum(1.0, scale * factor)).sum())
    reach = float(tokens[factor > 0].sum())
    while kept(high) < min(wanted, reach) * (1 - 1e-9) and high < 1e30:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if kept(middle) < wanted else (low, middle)
    return {cell: min(1.0, high * x) for cell, x in factors.items()}
