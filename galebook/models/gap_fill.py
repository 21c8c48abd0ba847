"""Impute long outturn gaps from other signals that are available during the gap.

The signals are the site's meter, its two forecasts and the output of the other sites. For each site
and signal, the model estimates the median ratio of outturn to signal and the dispersion of that ratio.
A gap is filled with the precision-weighted mean of the available signals' estimates.
Using medians and quartiles makes the fit robust to spikes and outages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import HOUR
from galebook.functions.parsing import finite
from galebook.operators.joins import join_lookup
from galebook.plans.metering import aggregate_half_hourly_power
from galebook.plans.site_series import build_regular_grid
from galebook.sinks.targets import store
from galebook.sources.feed import MEASURES, SITE_SLOT, read_site_series
from galebook.sources.meters import read_readings
from galebook.workspace import checkpoint

SIGNALS = ("meter", "latest", "initial", "peers")
MIN_EXAMPLES = 24
QUANTILE_ACCURACY = 1000

# Until a site has enough examples, signals in MW are used unscaled, with this relative dispersion.
DEFAULT_SCATTER = {"meter": 0.1, "latest": 0.3, "initial": 0.6}
MIN_SCATTER = 0.01

# Estimates at or above this multiple of the site's 99th percentile outturn are rejected as outliers.
CEILING_FACTOR = 1.5


def grid_with_signals(series: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the grid from :func:`build_regular_grid` with the signals and each site's observed ``capacity``."""
    meters = aggregate_half_hourly_power(readings).withColumnRenamed(
        "metered_mw", "meter"
    )
    grid = checkpoint(
        build_regular_grid(checkpoint(series)).join(meters, list(SITE_SLOT), "left")
    )
    p99_outturn = F.percentile_approx("outturn", 0.99, QUANTILE_ACCURACY)
    capacities = grid.groupBy("site_id").agg(
        F.when(p99_outturn > 0, p99_outturn).alias("capacity")
    )
    load_factor = F.when(
        F.col("outturn") >= 0, F.least("outturn", "capacity") / F.col("capacity")
    )
    site_loads = join_lookup(grid, capacities, ["site_id"]).withColumn(
        "load", load_factor
    )

    fleet = site_loads.groupBy("slot").agg(
        F.sum("load").alias("fleet_load"), F.count("load").alias("fleet_size")
    )
    peer_load = F.expr(
        "try_divide(fleet_load - coalesce(load, 0), fleet_size - int(load IS NOT NULL))"
    )
    return (
        join_lookup(site_loads, fleet, ["slot"])
        .withColumn("peers", peer_load)
        .drop("load", "fleet_load", "fleet_size")
    )


def fit_signals(grid: DataFrame) -> DataFrame:
    """Return one row per site with ``<signal>_ratio`` and ``<signal>_scatter``, null if there are too few examples."""
    aggregations = []
    for name in SIGNALS:
        ratio = F.when(
            (finite(name) > 0) & (F.col("outturn") > 0), F.col("outturn") / F.col(name)
        )
        quartiles = F.percentile_approx(ratio, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        q1, median, q3 = (
            F.when(F.count(ratio) >= MIN_EXAMPLES, quartiles[index])
            for index in range(3)
        )
        aggregations += [
            median.alias(f"{name}_ratio"),
            ((q3 - q1) / median + MIN_SCATTER).alias(f"{name}_scatter"),
        ]
    return grid.groupBy("site_id").agg(*aggregations)


def fill_gaps(grid: DataFrame, signal_stats: DataFrame) -> DataFrame:
    """Return the imputed ``outturn``, highest-weighted ``method`` and ``line_mw`` for each unreported half hour.

    Linear interpolation is used for a single half hour between two reported ones, and when no signal is usable.
    """
    gaps = join_lookup(
        grid.filter("outturn IS NULL"), signal_stats, ["site_id"], "left"
    )
    is_long_gap = F.col("line").isNull() | (
        F.col("bridged_seconds") > HOUR.total_seconds()
    )
    estimates = F.filter(
        F.array(*map(_weighted_estimate, SIGNALS)),
        lambda x: is_long_gap & x["weight"].isNotNull(),
    )

    weighted_sum = F.aggregate(
        "votes", F.lit(0.0), lambda acc, x: acc + x["weight"] * x["mw"]
    )
    total_weight = F.aggregate("votes", F.lit(0.0), lambda acc, x: acc + x["weight"])
    imputed = F.when(
        F.size("votes") > 0, F.greatest(weighted_sum / total_weight, F.lit(0.0))
    )
    fallback_method = F.when(F.col("line").isNull(), "unfilled").otherwise("line")
    return gaps.withColumn("votes", estimates).select(
        *SITE_SLOT,
        F.coalesce(imputed, "line").alias("outturn"),
        F.coalesce(F.array_max("votes")["signal"], fallback_method).alias("method"),
        F.col("line").alias("line_mw"),
    )


def _weighted_estimate(signal: str) -> Column:
    """Return a struct with the signal's estimate in ``mw`` and its ``weight``, which is null for an unusable signal."""
    estimate = F.col(signal) * F.coalesce(f"{signal}_ratio", F.lit(1.0))
    dispersion = F.coalesce(f"{signal}_scatter", F.lit(DEFAULT_SCATTER.get(signal)))
    is_plausible = estimate < F.coalesce(
        CEILING_FACTOR * F.col("capacity"), F.lit(math.inf)
    )
    weight = F.when(is_plausible, F.pow(dispersion, -2))
    return F.struct(
        weight.alias("weight"), F.lit(signal).alias("signal"), estimate.alias("mw")
    )


def learned_gap_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute the outturn of every half hour that a site did not report.

    Linear interpolation is inaccurate over hours or days; it is returned as ``line_mw`` for comparison.
    ``method`` names the highest-weighted signal, and the fitted parameters are stored as
    ``gap_fill_signals``.
    """
    grid = grid_with_signals(
        read_site_series(spark, data_dir, *MEASURES), read_readings(spark, data_dir)
    )
    return fill_gaps(grid, store(fit_signals(grid), out_dir, "gap_fill_signals"))
