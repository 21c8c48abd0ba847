"""Test rolling and grouped medians against reference calculations."""

from __future__ import annotations

from datetime import timedelta
from statistics import median

import pytest
from hypothesis import given
from hypothesis import strategies as st

from galebook.functions.calendar import DAY, HOUR, SIX_HOURS
from galebook.operators.medians import ranked_counts, ranked_median
from tests.compare import assert_same_rows
from tests.series import SERIES_SCHEMA, random_series, seeds

chunks = st.sampled_from([HOUR, timedelta(hours=5.5), SIX_HOURS, DAY, 40 * DAY])


@given(seeds)
def test_grouped_median_matches_python_median(make, seed):
    rows = random_series(seed)
    groups = {
        row[1]: [
            value for _, key, _, value in rows if key == row[1] and value is not None
        ]
        for row in rows
    }
    medians_df = (
        ranked_counts(make(SERIES_SCHEMA, rows), ["key"], "value")
        .groupBy("key")
        .agg(ranked_median("value"))
    )
    assert_same_rows(
        medians_df,
        [(key, median(values) if values else None) for key, values in groups.items()],
    )
