"""Time series data generators for the operator tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import accumulate

from hypothesis import strategies as st

START = datetime(2021, 1, 4)
SERIES_SCHEMA = "id long, key int, time timestamp_ntz, value double"

# Cover duplicate timestamps, both sides of a six-hour window frame boundary, and gaps that leave whole chunks empty.
STEPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, 60, 1800, 3600, 21600 - 1e-6, 21600, 40 * 86400)
]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def make_series(
    values: list[float | None], hours: list[float] | None = None
) -> list[tuple]:
    """Build rows for a single series, spaced one hour apart by default."""
    return [
        (index, 1, at(hours[index] if hours else index), value)
        for index, value in enumerate(values)
    ]


def random_series(seed: int, steps: list[timedelta] = STEPS) -> list[tuple]:
    """Generate ordered rows for several series: one long, some short, one with all-null values, one with a null key."""
    rng = random.Random(seed)
    rows = []
    for key, length, null_rate in (
        (None, 15, 0.3),
        (1, 120, 0.4),
        (2, 60, 0.95),
        (3, 5, 1.0),
        (4, 1, 0.0),
        (5, 9, 0.0),
    ):
        for offset in accumulate(rng.choices(steps, k=length)):
            value = None if rng.random() < null_rate else float(rng.randrange(-20, 20))
            rows.append((len(rows), key, START + offset, value))
    return rows


seeds = st.integers(0, 2**32)
