"""Cleaning, gap filling and rolling features for each wind farm's time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import (
    DAY,
    HALF_HOUR,
    SIX_HOURS,
    WEEK,
    seconds_since_origin,
    period_start,
    trading_block,
)
from galebook.operators.frames import Frame, with_frame_aggregates, with_medians
from galebook.operators.interpolate import (
    interpolate_between_neighbours,
    interpolate_by_position,
    interpolate_linear,
)
from galebook.operators.ranges import expand_range
from galebook.operators.series import ChunkedSeries
from galebook.schemas import FEED_COLUMNS
from galebook.sinks.targets import store
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import (
    MEASURES,
    read_site_series,
    parse_feed,
    drop_missing_slots,
)

SPIKE_WINDOW_RADIUS = timedelta(hours=3)
SPIKE_MIN_VALUES = 5
SPIKE_DEVIATIONS = 5
SPIKE_MIN_DEVIATION_MW = 1


def clean_site_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the national forecast's cleaning rules to each site's feed and write ``cleaned_site_forecast``.

    Deduplication keeps the lowest ``row_id`` of identical resends and retains all corrections to a slot.
    Gaps are interpolated within each site by row position, ordered by slot and ``row_id``.
    """
    raw = drop_missing_slots(read_dataset(spark, data_dir, "site_forecast_raw"))
    deduplicated = raw.groupBy("site_id", *FEED_COLUMNS).agg(
        F.min("row_id").alias("row_id")
    )
    parsed = parse_feed(deduplicated, "row_id", "site_id", "slot", *MEASURES)
    filled = interpolate_by_position(
        parsed, MEASURES, "slot", keys=["site_id"], tie_break=["row_id"]
    )
    cleaned = filled.select(
        "row_id", "site_id", "slot", trading_block("slot").alias("EFA"), *MEASURES
    )
    return store(cleaned, out_dir, "cleaned_site_forecast")


def build_regular_grid(series: DataFrame) -> DataFrame:
    """Resample each site's series to a half-hourly grid, keeping the measures of exactly matching rows.

    Where ``outturn`` is null, ``line`` is the time-based linear interpolation between the nearest non-null
    values, which are ``bridged_seconds`` apart.
    """
    with_neighbours = _add_outturn_neighbours(series, "second")
    # Expand each row into the half hours from its own slot up to, but excluding, the next row's slot.
    step = HALF_HOUR.total_seconds()
    end_time = F.coalesce("next_second", F.col("second") + 1)
    grid = expand_range(
        with_neighbours,
        F.ceil(F.col("second") / step),
        F.ceil(end_time / step),
        "half_hour",
    )

    grid_time = F.col("half_hour") * step
    last_known_time = F.coalesce("known_second", "previous_known_second")
    before = (last_known_time, F.coalesce("outturn", "previous_outturn"))
    after = ("next_known_second", "next_outturn")
    return grid.select(
        "site_id",
        period_start("half_hour", HALF_HOUR).alias("slot"),
        *(
            F.when(grid_time == F.col("second"), F.col(name)).alias(name)
            for name in series.columns
            if name in MEASURES
        ),
        interpolate_linear(grid_time, before, after).alias("line"),
        (F.col("next_known_second") - last_known_time).alias("bridged_seconds"),
    )


def regular_site_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's outturn to a complete half-hourly grid, for methods that need regular intervals.

    The grid runs from the site's first slot to its last. ``origin`` marks each value as ``reported``,
    ``interpolated`` by elapsed time, or ``unknown`` if it lacks a non-null neighbour on one side.
    """
    origin = F.when(F.col("outturn").isNotNull(), "reported").when(
        F.col("line").isNotNull(), "interpolated"
    )
    return build_regular_grid(read_site_series(spark, data_dir, "outturn")).select(
        "site_id",
        "slot",
        F.coalesce("outturn", "line").alias("outturn"),
        origin.otherwise("unknown").alias("origin"),
    )


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three outturn imputation methods per site using leave-one-out validation.

    Returns the mean absolute error of position-based interpolation, time-based interpolation and forward
    fill. This measures the accuracy cost of interpolating by position rather than time during cleaning.
    """
    with_neighbours = _add_outturn_neighbours(
        read_site_series(spark, data_dir, "outturn")
    )
    estimates = {
        "mae_position": interpolate_between_neighbours("outturn"),
        "mae_time": interpolate_linear(
            "second",
            ("previous_known_second", "previous_outturn"),
            ("next_known_second", "next_outturn"),
        ),
        "mae_carry": F.col("previous_outturn"),
    }
    errors = (
        F.avg(F.abs(estimate - F.col("outturn"))).alias(name)
        for name, estimate in estimates.items()
    )
    test_rows = with_neighbours.dropna(
        subset=["previous_outturn", "outturn", "next_outturn"]
    )
    return test_rows.groupBy("site_id").agg(F.count("*").alias("tested"), *errors)


def forecast_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write forecast model features to ``forecast_features``, one row per site and slot.

    Features include the trading block, the week, and the outturn's 30-minute and one-day lags, six-hour
    rolling median and seven-day rolling mean. All exclude the current and future outturn to prevent
    target leakage.
    """
    window_aggregates = {
        "lag_30m": (F.max("outturn"), Frame.lagged(HALF_HOUR)),
        "lag_1d": (F.max("outturn"), Frame.lagged(DAY)),
        "median_6h": (F.collect_list("outturn"), Frame.preceding(SIX_HOURS)),
    }
    rolling_sums = {
        "sum_7d": (F.col("outturn"), Frame.preceding(WEEK)),
        "count_7d": (F.col("outturn").isNotNull(), Frame.preceding(WEEK)),
    }
    series = read_site_series(spark, data_dir, "latest", "outturn")
    with_calendar = series.withColumns(
        {"EFA": trading_block("slot"), "week": F.weekofyear("slot")}
    )
    windowed = with_frame_aggregates(
        with_calendar,
        "slot",
        window_aggregates,
        whole_sums=rolling_sums,
        keys=["site_id"],
        chunk=12 * WEEK,
    )
    features = with_medians(windowed, ["median_6h"]).withColumn(
        "mean_7d", F.try_divide("sum_7d", "count_7d")
    )
    return store(features.drop("sum_7d", "count_7d"), out_dir, "forecast_features")


def outturn_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outturn spikes with a Hampel filter before they affect interpolation and aggregates.

    Each value is compared with a window of three hours on either side, which must hold at least five
    values. It is a spike if its distance from the window median exceeds five times the median absolute
    deviation (MAD), with the MAD floored at 1 MW.
    """
    non_null = read_site_series(spark, data_dir, "outturn").filter(
        "outturn IS NOT NULL"
    )
    window_aggregates = {
        "nearby": (F.collect_list("outturn"), Frame.centred(SPIKE_WINDOW_RADIUS))
    }
    windowed = with_frame_aggregates(
        non_null, "slot", window_aggregates, keys=["site_id"]
    )
    windowed = windowed.filter(F.size("nearby") >= SPIKE_MIN_VALUES)
    with_local_median = with_medians(
        windowed.withColumn("local_median", F.col("nearby")), ["local_median"]
    )

    distance = F.abs(F.col("outturn") - F.col("local_median"))
    candidates = with_local_median.filter(
        distance > SPIKE_DEVIATIONS * SPIKE_MIN_DEVIATION_MW
    )
    deviations = F.transform(
        "nearby", lambda value: F.abs(value - F.col("local_median"))
    )
    with_local_mad = with_medians(
        candidates.withColumn("local_mad", deviations), ["local_mad"]
    )
    return with_local_mad.filter(distance > SPIKE_DEVIATIONS * F.col("local_mad")).drop(
        "nearby"
    )


def _add_outturn_neighbours(series: DataFrame, *extra_columns: str) -> DataFrame:
    """Add each row's time as ``second``, plus the value and time of the previous and next non-null outturn."""
    second = seconds_since_origin("slot")
    with_seconds = series.withColumns(
        {"second": second, "known_second": F.when(F.col("outturn").isNotNull(), second)}
    )
    chunks = ChunkedSeries.by_calendar(with_seconds, ["site_id"], "slot")
    return chunks.scan(neighbours=["outturn", "known_second", *extra_columns])
