"""Check physical plans for scalability regressions."""

from __future__ import annotations

import re

import pytest

from galebook.catalog import all_jobs
from galebook.plans.order_upkeep import OrderArchive
from galebook.sources.datasets import read_dataset
from tests.compare import get_physical_plan

JOBS = all_jobs()
UNSCALABLE_PLAN_PATTERN = re.compile(
    "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize(
    "job",
    [
        "interpolate_meter_readings",
        "rolling_median_meter_readings",
        "regular_site_grid",
        "forecast_known_at_entry",
        "committed_volume_by_half_hour",
        "approx_rolling_median",
    ],
)
def test_plan_has_no_unscalable_operators(spark, awkward_dir, job):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(JOBS[job](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", ["largest_wind_ramps", "top_members_by_week", "peak_commitments"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, job):
    plan = get_physical_plan(JOBS[job](spark, awkward_dir))
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == len(re.findall(r" AS \w*rank#", plan))
        > 0
    )


def test_interpolation_shuffles_rows_once_and_reuses_exchange_for_summaries(
    spark, awkward_dir
):
    interpolated_df = JOBS["interpolate_meter_readings"](spark, awkward_dir)
    interpolated_df.collect()
    plan = get_physical_plan(interpolated_df).partition("Initial Plan")[0]
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == [
        "_chunk",
        "_series",
    ]
    assert plan.count("ReusedExchange") == 1


def test_archive_date_filter_prunes_partitions(spark, awkward_dir, out_dir):
    archive = OrderArchive(spark, out_dir)
    archive.write(read_dataset(spark, awkward_dir, "order_records"))
    day_df = archive.read().filter("delivery_date = DATE '2021-01-01'")
    assert re.search(
        r"PartitionFilters: .*delivery_date#\d+ = 2021-01-01",
        get_physical_plan(day_df, "formatted"),
    )
