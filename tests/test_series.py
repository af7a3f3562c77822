"""Gap filling agrees with pandas linear interpolation, per series, in row order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators.series import fill_forward_backward, interpolate_linear

values = st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values)
def test_interpolation_matches_pandas(spark, a, b):
    rows = [("a", i, v) for i, v in enumerate(a)] + [("b", i, v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = interpolate_linear(df, ["k"], ["t"], ["v"]).toPandas().sort_values(["k", "t"])
    for key, series in (("a", a), ("b", b)):
        want = pd.Series(series, dtype="float64").interpolate(method="linear")
        have = got[got["k"] == key]["v"].to_numpy(dtype=float)
        np.testing.assert_allclose(have, want.to_numpy(), rtol=1e-12, atol=1e-12, equal_nan=True)


def test_forward_then_backward_fill(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 3.0), ("a", 3, None), ("a", 4, 5.0), ("a", 5, None),
                                ("b", 1, None)], "k string, t long, v double")
    got = fill_forward_backward(df, ["k"], ["t"], ["v"]).orderBy("k", "t").collect()
    assert [r["v"] for r in got] == [3.0, 3.0, 3.0, 5.0, 5.0, None]


gaps = st.lists(st.tuples(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)),
                          st.integers(0, 200), st.booleans()), min_size=1, max_size=16)


def _ordered(rows):
    """Rows (time, seq, value) in series order: no time first, then by time and seq."""
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def _timed_rows(spec):
    """Times advance by 0-200 minutes, so series cross many hourly chunks; some rows have no time."""
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, minutes = [], 0
    for seq, (v, step, timed) in enumerate(spec):
        minutes += step
        rows.append((t0 + dt.timedelta(minutes=minutes) if timed or seq == 0 else None, seq, v))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=gaps, b=gaps)
def test_interpolation_across_chunks_matches_pandas(spark, a, b):
    series = {"a": _ordered(_timed_rows(a)), "b": _ordered(_timed_rows(b))}
    rows = [(k, t, s, v) for k, rs in series.items() for t, s, v in rs]
    df = spark.createDataFrame(rows, "k string, t timestamp, s long, v double")
    got = interpolate_linear(df, ["k"], ["t", "s"], ["v"]).toPandas()
    for key, rs in series.items():
        want = pd.Series([v for _, _, v in rs], dtype="float64").interpolate(method="linear")
        have = got[got["k"] == key].set_index("s").loc[[s for _, s, _ in rs], "v"].to_numpy(dtype=float)
        np.testing.assert_allclose(have, want.to_numpy(), rtol=1e-12, atol=1e-12, equal_nan=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=gaps)
def test_fill_across_chunks_matches_pandas(spark, a):
    rs = _ordered(_timed_rows(a))
    df = spark.createDataFrame([("a", t, s, v) for t, s, v in rs], "k string, t timestamp, s long, v double")
    got = fill_forward_backward(df, ["k"], ["t", "s"], ["v"]).toPandas().set_index("s")
    want = pd.Series([v for _, _, v in rs], dtype="float64").ffill().bfill()
    have = got.loc[[s for _, s, _ in rs], "v"].to_numpy(dtype=float)
    np.testing.assert_allclose(have, want.to_numpy(), rtol=0, atol=0, equal_nan=True)
