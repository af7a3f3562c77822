"""Gap filling over ordered series with window functions.

Frames count rows, not time: the n-th row of a device is position n whatever
the clock says. Backward-looking quantities use a descending running window,
which Spark evaluates in one streaming pass, instead of a frame reaching to
``unboundedFollowing``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import cut_lineage

# Series are cut into chunks of this many seconds of their first order column;
# windows run per (series, chunk), so one long or busy series is spread over
# many tasks, and a small per-chunk summary carries values across chunk edges.
CHUNK_SECONDS = 3600
_NULL_CHUNK = -(2 ** 62)


def _windows(keys: list[str], order: list[str]):
    fwd = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    bwd = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    run = (Window.unboundedPreceding, Window.currentRow)
    return fwd, fwd.rowsBetween(*run), bwd.rowsBetween(*run)


def _with_chunk(df: DataFrame, order: list[str]) -> DataFrame:
    """Chunk number from the first order column (a timestamp); rows without one come first."""
    t = F.unix_micros(F.col(order[0]).cast("timestamp"))
    chunk = F.coalesce(F.floor(t / F.lit(CHUNK_SECONDS * 1_000_000)), F.lit(_NULL_CHUNK)).cast("long")
    return df.withColumn("_chunk", chunk)


def _carried(summary: DataFrame, keys: list[str], last_cols: dict[str, str], first_cols: dict[str, str]) -> DataFrame:
    """Per chunk: the last non-null of earlier chunks and the first non-null of later chunks.

    ``last_cols`` / ``first_cols`` map an output name to a struct column of the
    summary that is null when the chunk has no such value.
    """
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    after = cw.rowsBetween(1, Window.unboundedFollowing)
    exprs = {k: F.last(F.col(v), ignorenulls=True).over(before) for k, v in last_cols.items()}
    exprs.update({k: F.first(F.col(v), ignorenulls=True).over(after) for k, v in first_cols.items()})
    return summary.withColumns(exprs)


def interpolate_linear(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Fill nulls in ``cols`` linearly by row position within each ``keys`` series.

    Leading nulls stay null; trailing nulls take the last value. ``order`` must
    be a total order within a series (add a sequence column as tie-breaker) and
    starts with the series' time column. Positions are numbered per chunk and
    offset by the row counts of earlier chunks, so they equal whole-series
    row numbers.
    """
    if not cols:
        return df
    ck = keys + ["_chunk"]
    fwd, run_f, run_b = _windows(ck, order)
    out = _with_chunk(df, order).withColumn("_lpos", F.row_number().over(fwd))
    local = {}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        val = F.col(c)
        has = val.isNotNull()
        at = F.when(has, F.col("_lpos"))
        local[f"_pv{i}"] = F.last(F.when(has, val), ignorenulls=True).over(run_f)
        local[f"_pp{i}"] = F.last(at, ignorenulls=True).over(run_f)
        local[f"_nv{i}"] = F.last(F.when(has, val), ignorenulls=True).over(run_b)
        local[f"_np{i}"] = F.last(at, ignorenulls=True).over(run_b)
        aggs += [F.max_by(F.struct(val.alias("v"), at.alias("p")), at).alias(f"_cl{i}"),
                 F.min_by(F.struct(val.alias("v"), at.alias("p")), at).alias(f"_cf{i}")]
    # The rows and their per-chunk summary both read this step; written once, it is computed once.
    out = cut_lineage(out.withColumns(local), "series")
    summary = out.groupBy(*ck).agg(*aggs)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    shifted = {}
    for i in range(len(cols)):
        for side in ("l", "f"):
            s_ = F.col(f"_c{side}{i}")
            shifted[f"_c{side}{i}"] = F.when(s_["p"].isNotNull(), F.struct(
                s_["v"].alias("v"), (s_["p"] + F.col("_off")).alias("p")))
    summary = summary.withColumns(shifted)
    summary = _carried(summary, keys, {f"_bp{i}": f"_cl{i}" for i in range(len(cols))},
                       {f"_an{i}": f"_cf{i}" for i in range(len(cols))})
    keep = ck + ["_off"] + [f"_bp{i}" for i in range(len(cols))] + [f"_an{i}" for i in range(len(cols))]
    out = out.join(summary.select(*keep), ck)
    pos = F.col("_off") + F.col("_lpos")
    filled = {}
    for i, c in enumerate(cols):
        lp, ln = F.col(f"_pp{i}").isNotNull(), F.col(f"_np{i}").isNotNull()
        pv = F.when(lp, F.col(f"_pv{i}")).otherwise(F.col(f"_bp{i}")["v"])
        pp = F.when(lp, F.col(f"_pp{i}") + F.col("_off")).otherwise(F.col(f"_bp{i}")["p"])
        nv = F.when(ln, F.col(f"_nv{i}")).otherwise(F.col(f"_an{i}")["v"])
        np_ = F.when(ln, F.col(f"_np{i}") + F.col("_off")).otherwise(F.col(f"_an{i}")["p"])
        slope = (nv - pv) / (np_ - pp).cast("double")
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
                     .when(pv.isNull(), F.lit(None).cast("double"))
                     .when(nv.isNull(), pv.cast("double"))
                     .otherwise(slope * (pos - pp) + pv)).cast(df.schema[c].dataType)
    out = out.withColumns(filled)
    return out.select(*df.columns)


def fill_forward_backward(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Replace nulls by the last earlier value, else the first later value.

    Runs per (series, chunk) with the last value of earlier chunks and the
    first value of later chunks carried in from a per-chunk summary.
    """
    if not cols:
        return df
    ck = keys + ["_chunk"]
    fwd, run_f, run_b = _windows(ck, order)
    out = cut_lineage(_with_chunk(df, order).withColumn("_lpos", F.row_number().over(fwd)), "series")
    aggs = []
    for i, c in enumerate(cols):
        at = F.when(F.col(c).isNotNull(), F.col("_lpos"))
        aggs += [F.max_by(F.col(c), at).alias(f"_cl{i}"), F.min_by(F.col(c), at).alias(f"_cf{i}")]
    summary = out.groupBy(*ck).agg(*aggs)
    summary = _carried(summary, keys, {f"_bp{i}": f"_cl{i}" for i in range(len(cols))},
                       {f"_an{i}": f"_cf{i}" for i in range(len(cols))})
    keep = ck + [f"_bp{i}" for i in range(len(cols))] + [f"_an{i}" for i in range(len(cols))]
    out = out.join(summary.select(*keep), ck)
    out = out.withColumns({
        c: F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(run_f), F.col(f"_bp{i}"),
                      F.last(F.col(c), ignorenulls=True).over(run_b), F.col(f"_an{i}"))
        for i, c in enumerate(cols)
    })
    return out.select(*df.columns)


def whole_table_max(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Attach one-row whole-table statistics to every row.

    The statistics frame is a global aggregate and so has exactly one row: its
    broadcast is bounded whatever the input size.
    """
    stats = df.agg(*[e.alias(k) for k, e in exprs.items()])
    return df.crossJoin(F.broadcast(stats))
