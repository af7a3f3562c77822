"""Corridor times, road demand, departure advice and the outlook on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from roadpulse.operators import outlook
from roadpulse.operators.features import FEATURES, TARGET

T0 = datetime(2026, 2, 3, 8, tzinfo=timezone.utc)


def test_outlook_joins_by_time_and_learns_from_the_past_only(spark):
    """A minute is missing, and the last rows of the validation part are changed."""
    minutes = [i for i in range(200) if i != 50]

    def table(changed_from: int):
        rows = [(T0 + timedelta(minutes=i), *[float(i % 7)] * len(FEATURES), 0.9 if i >= changed_from else 0.3 + 0.01 * (i % 20)) for i in minutes]
        return spark.createDataFrame(rows, "minute timestamp, " + ", ".join(f"`{x}` double" for x in [*FEATURES, TARGET]))

    split = spark.createDataFrame([(T0 + timedelta(minutes=i), "train" if i < 160 else "validation") for i in minutes], "minute timestamp, split string")
    found = []
    for changed_from in (999, 190):
        features = table(changed_from)
        rows = outlook.congestion_outlook(features, split, {h: outlook.fit_outlook(features, split, h) for h in (5, 30)}).collect()
        assert len(rows) == 2 * len(minutes)
        found.append({(round((r["minute"].astimezone(timezone.utc) - T0).total_seconds() / 60), r["horizon_min"]): r for r in rows})
    assert found[0][45, 5]["actual"] is None and found[0][198, 5]["actual"] is None
    assert found[0][40, 5]["actual"] == pytest.approx(0.35) and found[0][40, 5]["last_value"] == pytest.approx(0.3)
    for (minute, horizon), row in found[0].items():
        assert 0 <= row["predicted"] <= 1
        if minute < 190:
            assert row["predicted"] == pytest.approx(found[1][minute, horizon]["predicted"], abs=1e-9)
