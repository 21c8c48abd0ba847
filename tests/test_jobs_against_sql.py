"""Test that each deterministic job returns the same columns, types and rows as its reference SQL query."""

from __future__ import annotations

import inspect
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from galebook.catalog import all_jobs
from galebook.models import calibration_sql
from galebook.plans import (
    accuracy_sql,
    forecast_upkeep_sql,
    ingest_sql,
    metering_sql,
    order_book_sql,
    order_upkeep_sql,
    quality_sql,
    site_series_sql,
    statements_sql,
    totals_sql,
    wind_and_orders_sql,
)
from galebook.sinks.database import DatabaseSettings
from galebook.streaming import forecasts_sql, meters_sql, orders_sql
from tests.compare import assert_matches_sql

JOBS = all_jobs()
SQL_BY_JOB = {
    "monthly_member_statements": statements_sql.MEMBER_STATEMENTS_SQL,
    "ingest_forecast_csv": ingest_sql.FORECAST_ROWS_SQL,
    "ingest_order_json": ingest_sql.ORDER_ROWS_SQL,
    "audit_landing_files": ingest_sql.AUDITED_FILES_SQL,
    "order_schema_drift": ingest_sql.FIELD_CENSUS_SQL,
    "quarantine_bad_orders": quality_sql.QUARANTINE_REASONS_SQL,
    "resubmitted_orders": quality_sql.RESUBMITTED_ORDERS_SQL,
    "forecast_value_audit": quality_sql.FORECAST_VALUE_AUDIT_SQL,
    "forecast_gap_runs": quality_sql.FORECAST_GAP_RUNS_SQL,
    "feed_punctuality": quality_sql.FEED_PUNCTUALITY_SQL,
    "join_coverage_by_day": quality_sql.JOIN_COVERAGE_SQL,
    "upsert_linear_orders": order_upkeep_sql.CURRENT_ORDERS_SQL,
    "order_version_history": order_upkeep_sql.ORDER_VERSIONS_SQL,
    "refresh_daily_volume": order_upkeep_sql.DAILY_VOLUME_CHANGES_SQL,
    "archive_orders_by_day": order_upkeep_sql.ARCHIVE_DAYS_SQL,
    "upsert_site_series": forecast_upkeep_sql.SITE_SERIES_SQL,
    "merge_forecast_updates": forecast_upkeep_sql.NATIONAL_SERIES_SQL,
    "restate_rolling_median": forecast_upkeep_sql.RESTATED_MEDIANS_SQL,
    "clean_site_forecasts": site_series_sql.CLEAN_SITE_FORECASTS_SQL,
    "regular_site_grid": site_series_sql.REGULAR_SITE_GRID_SQL,
    "interpolation_backtest": site_series_sql.INTERPOLATION_BACKTEST_SQL,
    "forecast_feature_table": site_series_sql.FORECAST_FEATURES_SQL,
    "outturn_spike_flags": site_series_sql.OUTTURN_SPIKES_SQL,
    "interpolate_meter_readings": metering_sql.INTERPOLATED_READINGS_SQL,
    "rolling_median_meter_readings": metering_sql.ROLLING_MEDIAN_READINGS_SQL,
    "reconcile_meters_with_outturn": metering_sql.METER_RECONCILIATION_SQL,
    "rolling_median_by_portfolio": totals_sql.ROLLING_MEDIAN_BY_PORTFOLIO_SQL,
    "trading_block_totals": totals_sql.TRADING_BLOCK_TOTALS_SQL,
    "local_clock_block_totals": totals_sql.LOCAL_CLOCK_BLOCK_TOTALS_SQL,
    "daily_totals_counted_once": totals_sql.DAILY_TOTALS_COUNTED_ONCE_SQL,
    "week_over_week_totals": totals_sql.WEEK_OVER_WEEK_TOTALS_SQL,
    "order_volume_cube": totals_sql.ORDER_VOLUME_CUBE_SQL,
    "forecast_error_by_block": accuracy_sql.ERROR_BY_BLOCK_SQL,
    "forecast_error_by_lead_time": accuracy_sql.ERROR_BY_LEAD_TIME_SQL,
    "forecast_revisions": accuracy_sql.FORECAST_REVISIONS_SQL,
    "largest_wind_ramps": accuracy_sql.LARGEST_WIND_RAMPS_SQL,
    "low_wind_spells": accuracy_sql.LOW_WIND_SPELLS_SQL,
    "forecast_known_at_entry": wind_and_orders_sql.FORECAST_KNOWN_AT_ENTRY_SQL,
    "wind_over_delivery_window": wind_and_orders_sql.WIND_OVER_DELIVERY_WINDOW_SQL,
    "committed_volume_by_half_hour": wind_and_orders_sql.COMMITTED_VOLUME_SQL,
    "wind_volume_correlation": wind_and_orders_sql.WIND_VOLUME_CORRELATION_SQL,
    "price_by_wind_band": wind_and_orders_sql.PRICE_BY_WIND_BAND_SQL,
    "merit_order_curve": order_book_sql.MERIT_ORDER_CURVE_SQL,
    "marginal_prices": order_book_sql.MARGINAL_PRICES_SQL,
    "peak_commitments": order_book_sql.PEAK_COMMITMENTS_SQL,
    "top_members_by_week": order_book_sql.TOP_MEMBERS_SQL,
    "search_order_text": order_book_sql.ORDER_TEXT_SEARCH_SQL,
    "linked_order_groups": order_book_sql.LINKED_ORDER_GROUPS_SQL,
    "stream_clean_forecasts": forecasts_sql.CLEAN_FORECASTS_SQL,
    "stream_rolling_median": forecasts_sql.SITE_MEDIANS_SQL,
    "stream_daily_agg": orders_sql.DAILY_TOTALS_SQL,
    "stream_slot_position": orders_sql.SLOT_POSITIONS_SQL,
    "stream_gap_fill": meters_sql.GAP_FILLS_SQL,
    "stream_half_hour_power": meters_sql.HALF_HOUR_POWER_SQL,
    "stream_meter_silences": meters_sql.METER_SILENCES_SQL,
    "smoothed_forecast_bias": calibration_sql.SMOOTHED_BIAS_SQL,
    "walk_forward_calibration": calibration_sql.WALK_FORWARD_SQL,
}


def check(spark: SparkSession, job: str, data_dir: str) -> None:
    db_settings = DatabaseSettings(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    job_kwargs = (
        {"settings": db_settings}
        if "settings" in inspect.signature(JOBS[job]).parameters
        else {}
    )
    result_df = JOBS[job](spark, data_dir, **job_kwargs)
    if job in SQL_BY_JOB:
        assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since single-threaded query planning dominates on small datasets."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["data"]): pool.submit(
            check, spark, case["job"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_reference_sql(checks, job, data):
    checks[job, data].result()


@pytest.mark.parametrize("job", sorted(JOBS.keys() - SQL_BY_JOB.keys()))
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_job_without_reference_sql_handles_edge_cases(checks, job, data):
    checks[job, data].result()
