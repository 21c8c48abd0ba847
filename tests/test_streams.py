"""Test streaming jobs with one file per micro-batch, out-of-order rows and interruptions between writes."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from galebook.plans.forecast_orders_sql import DELIVERED_ORDERS_SQL
from galebook.schemas import DATASETS
from galebook.sources.datasets import stream_dataset
from galebook.sources.views_sql import READINGS_CTE
from galebook.streaming import forecasts_sql, meters_sql, orders_sql
from galebook.streaming.forecasts import (
    CleanForecasts,
    RollingMedians,
    stream_rolling_median,
)
from galebook.streaming.meters import GapFills, HalfHourPower, MeterSilences
from galebook.streaming.orders import SlotPositions, build_position_events
from tests.awkward import generate_edge_case_datasets, write_datasets
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.series import at
from tests.stops import stopped_at_commit


@pytest.fixture
def stream(spark, awkward_dir):
    return lambda name: stream_dataset(spark, awkward_dir, name, bytes_per_batch=1)


@pytest.fixture
def readings(make):
    """Return a factory that builds a batch of one site's readings from ``(reading_id, hour, power)`` tuples."""
    return lambda *rows: make(
        DATASETS["meter_readings"],
        [(n, 1, at(hour), at(hour), mw) for n, hour, mw in rows],
    )


def stop_and_resume(job_factory, source, commit):
    with stopped_at_commit(commit):
        job_factory().catch_up(source)
    resumed_job = job_factory()
    resumed_job.catch_up(source)
    return resumed_job


@pytest.mark.parametrize(
    ("job", "dataset", "sql", "commit"),
    [
        (CleanForecasts, "site_forecast_raw", forecasts_sql.CLEAN_FORECASTS_SQL, 2),
        (RollingMedians, "site_forecast_raw", forecasts_sql.SITE_MEDIANS_SQL, 4),
        (GapFills, "meter_readings", meters_sql.GAP_FILLS_SQL, 6),
        (MeterSilences, "meter_readings", meters_sql.METER_SILENCES_SQL, 6),
    ],
    ids=["clean_forecasts", "rolling_medians", "gap_fills", "meter_silences"],
)
def test_resumed_stream_matches_full_rebuild(
    spark, awkward_dir, out_dir, stream, job, dataset, sql, commit
):
    resumed_job = stop_and_resume(lambda: job(spark, out_dir), stream(dataset), commit)
    assert_matches_sql(resumed_job.read(), sql, awkward_dir)


def test_half_hour_power_quarantines_late_readings(spark, awkward_dir, out_dir, stream):
    job = stop_and_resume(
        lambda: HalfHourPower(spark, out_dir), stream("meter_readings"), commit=6
    )
    assert_matches_sql(job.read(), meters_sql.HALF_HOUR_POWER_SQL, awkward_dir)
    late_sql = f"WITH {READINGS_CTE} SELECT reading_id FROM readings WHERE received_at > read_at + INTERVAL 2 HOUR"
    assert_same_rows(
        job.late_readings.read().select("reading_id"), run_sql(late_sql, awkward_dir)
    )


def test_slot_positions_combine_order_and_forecast_streams(
    spark, awkward_dir, out_dir, stream
):
    events = build_position_events(stream("order_records"), stream("forecast_updates"))
    job = stop_and_resume(lambda: SlotPositions(spark, out_dir), events, commit=4)
    assert_matches_sql(job.catch_up(events), orders_sql.SLOT_POSITIONS_SQL, awkward_dir)


def test_restarted_job_processes_new_files(spark, tmp_path, out_dir):
    rows = sorted(
        generate_edge_case_datasets()["site_forecast_raw"],
        key=lambda row: row["received_at"],
    )
    for new_rows in (rows[:400], rows[400:]):
        data_dir = write_datasets(tmp_path / "data", {"site_forecast_raw": new_rows})
        assert_matches_sql(
            stream_rolling_median(spark, data_dir, out_dir),
            forecasts_sql.SITE_MEDIANS_SQL,
            data_dir,
        )


def test_gap_is_filled_once_closed_and_updated_by_late_reading(
    spark, out_dir, readings
):
    def process_batch(batch_id, *rows):
        job = GapFills(spark, out_dir)
        job.apply(readings(*rows), str(batch_id))
        return job.read().select("reading_id", "before_id", "after_id", "power_mw")

    assert_same_rows(process_batch(0, (1, 0, 0.0), (2, 100, None)), [])
    assert_same_rows(process_batch(1, (3, 900, 12.0)), [(2, 1, 3, 6.0)])
    assert_same_rows(process_batch(2, (4, 500, None)), [(2, 1, 3, 4.0), (4, 1, 3, 8.0)])


def test_late_readings_split_and_remove_reporting_gaps(spark, out_dir, readings):
    job = MeterSilences(spark, out_dir)
    job.apply(readings((1, 0, 1.0), (2, 1, 1.0), (3, 5, 1.0), (4, 2, None)), "0")
    assert_same_rows(
        job.read(),
        [(1, at(0), at(1), 3600), (1, at(1), at(5), timedelta(hours=4).seconds)],
    )
    job.apply(readings((5, 0.5, 1.0), (6, 3, 1.0)), "1")
    assert_same_rows(job.read(), [(1, at(1), at(3), 7200), (1, at(3), at(5), 7200)])


def test_checkpoint_loss_does_not_skip_rows(spark, tmp_path, out_dir, readings):
    class WithNewCheckpoint(HalfHourPower):
        """Write to the same tables from a new checkpoint, so batch IDs restart at 0."""

    for i, job_class in enumerate((HalfHourPower, WithNewCheckpoint)):
        readings((i, 0, 2.0 + i)).write.parquet(
            f"{tmp_path}/meter_readings.parquet", mode="append"
        )
        result = job_class(spark, out_dir).catch_up(
            stream_dataset(spark, str(tmp_path), "meter_readings")
        )
    assert_same_rows(result, [(1, at(0), 0, 2, 2.5, 3.0)])


def test_readings_batch_does_not_scan_older_partitions(spark, out_dir, readings):
    fills = GapFills(spark, out_dir)
    silences = MeterSilences(spark, out_dir)
    for job in (fills, silences):
        job.apply(readings(*((day, 24 * day, 1.0) for day in range(10))), "0")
    assert fills.days.runs.read().count() == 1

    old_partitions = {str(at(24 * day).date()) for day in range(9)}
    for table in (fills.readings, silences.heard, silences.silences):
        for file in (
            file
            for folder in table.folders(old_partitions)
            for file in Path(folder).glob("*.parquet")
        ):
            file.write_text("Corrupted for the test, so that reading it fails.")
    for job in (fills, silences):
        job.apply(readings((10, 24 * 12, None), (11, 24 * 12 + 1, 3.0)), "1")
    assert_same_rows(fills.read().select("reading_id", "power_mw"), [(10, 2.0)])
    latest_df = silences.silences.read({str(at(24 * 9).date())})
    assert_same_rows(
        latest_df.select("silent_from", "silent_to"), [(at(24 * 9), at(24 * 12 + 1))]
    )
