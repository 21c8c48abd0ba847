"""Reports on forecast accuracy, and on the wind ramps and low-wind spells where it matters most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.functions.calendar import (
    HALF_HOUR,
    HOUR,
    seconds_since_origin,
    on_half_hour,
    period_index,
    trading_block,
)
from galebook.functions.parsing import feed_time
from galebook.operators.frames import Frame, with_frame_aggregates
from galebook.operators.joins import join_lookup
from galebook.operators.latest import deduplicate_by_id
from galebook.operators.medians import ranked_counts, ranked_median
from galebook.operators.series import ChunkedSeries
from galebook.schemas import LATEST_PUBLISHED
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import (
    ISSUE_ORDER,
    MEASURES,
    get_forecast_issues,
    aggregate_max_by_slot,
    read_site_series,
    parse_feed_with_valid_slots,
)
from galebook.workspace import checkpoint

LEAD_STEP_HOURS = 6
RAMPS_PER_DIRECTION = 10
MIN_SPELL_SLOTS = 12


def forecast_error_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute initial and latest forecast errors per site and trading block, to show how much updates help.

    Error is forecast minus outturn. Bias, MAE and RMSE only use slots where all three values
    are non-null, so both forecasts are evaluated on the same slots.
    """
    metrics = []
    for forecast_col in ("initial", "latest"):
        error = F.col(forecast_col) - F.col("outturn")
        metrics += [
            F.avg(error).alias(f"{forecast_col}_bias"),
            F.avg(F.abs(error)).alias(f"{forecast_col}_mae"),
            F.sqrt(F.avg(error * error)).alias(f"{forecast_col}_rmse"),
        ]
    complete_df = read_site_series(spark, data_dir, *MEASURES).dropna()
    grouped_by_block = complete_df.groupBy(
        "site_id", trading_block("slot").alias("EFA")
    )
    return grouped_by_block.agg(F.count("*").alias("slot_count"), *metrics)


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national forecast error metrics by lead time, measured from publication to the slot.

    This shows how early a forecast is reliable enough to trade on. ``lead_hours`` is rounded down to a
    multiple of six. Error is the issued forecast minus the slot's maximum outturn in the raw forecast.
    The median is exact.
    """
    updates_df = read_dataset(spark, data_dir, "forecast_updates")
    issues_df = parse_feed_with_valid_slots(
        updates_df,
        "update_id",
        "latest",
        feed_time(LATEST_PUBLISHED).alias("published"),
    )
    lead_bucket = F.floor(
        (seconds_since_origin("slot") - seconds_since_origin("published"))
        / (LEAD_STEP_HOURS * 3600)
    )
    forecasts_df = deduplicate_by_id(
        issues_df.filter("latest IS NOT NULL AND published < slot"), "update_id"
    ).select(
        "slot",
        "latest",
        (lead_bucket * LEAD_STEP_HOURS).cast("int").alias("lead_hours"),
    )
    actuals_df = aggregate_max_by_slot(
        read_dataset(spark, data_dir, "forecast_raw"), "outturn"
    ).dropna()
    errors_df = join_lookup(forecasts_df, actuals_df, ["slot"]).selectExpr(
        "lead_hours", "latest - outturn AS error", "abs(latest - outturn) AS size"
    )
    return (
        ranked_counts(errors_df, ["lead_hours"], "size", error_sum=F.sum("error"))
        .groupBy("lead_hours")
        .agg(
            F.expr("sum(value_count) AS issue_count"),
            F.expr("sum(error_sum) / sum(value_count) AS bias"),
            F.expr("sum(size * value_count) / sum(value_count) AS mae"),
            ranked_median("size").alias("median_abs_error"),
        )
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count, magnitude and direction reversals of national forecast revisions per slot.

    An oscillating forecast forces traders to unwind trades, even if its final value is accurate.
    ``path_mw`` is the sum of absolute revisions. An issue that repeats the previous value is not a revision.
    """
    issues_df = deduplicate_by_id(
        get_forecast_issues(read_dataset(spark, data_dir, "forecast_updates")),
        "update_id",
    )
    changes_df = (
        ChunkedSeries.by_rank(issues_df, ["slot"], ISSUE_ORDER)
        .changes_in("latest")
        .scan(neighbours=["latest"])
    )
    delta = F.expr("latest - previous_latest")
    next_delta = F.expr("next_latest - latest")
    return changes_df.groupBy("slot").agg(
        F.count(delta).alias("revision_count"),
        F.count_if(delta * next_delta < 0).alias("reversal_count"),
        F.min_by("latest", "position").alias("first_mw"),
        F.max_by("latest", "position").alias("last_mw"),
        F.sum(F.zeroifnull(F.abs(delta))).alias("path_mw"),
    )


def largest_wind_ramps(
    spark: SparkSession, data_dir: str, top_n: int = RAMPS_PER_DIRECTION
) -> DataFrame:
    """Rank each site's ``top_n`` one-hour outturn ramps in each direction. These ramps drive the use of reserves.

    ``slot`` is the end of the hour, and ``forecast_change_mw`` shows how much of the ramp was forecast.
    Ties are broken by earliest slot.
    """
    outturn_df = read_site_series(spark, data_dir, "latest", "outturn").filter(
        "outturn IS NOT NULL"
    )
    lag_aggs = {
        f"{name}_before": (F.max(name), Frame.lagged(HOUR))
        for name in ("latest", "outturn")
    }
    ramps_df = (
        with_frame_aggregates(outturn_df, "slot", lag_aggs, keys=["site_id"])
        .filter("outturn != outturn_before")
        .selectExpr(
            "site_id",
            "if(outturn > outturn_before, 'up', 'down') AS direction",
            "slot",
            "outturn - outturn_before AS change_mw",
            "latest - latest_before AS forecast_change_mw",
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a site's entire series.
    rank_window = Window.partitionBy("site_id", "direction").orderBy(
        F.abs("change_mw").desc(), "slot"
    )
    ranked_df = ramps_df.withColumn(
        "ramp_rank", F.row_number().over(rank_window)
    ).filter(F.col("ramp_rank") <= top_n)
    return ranked_df.select(
        "site_id", "direction", "ramp_rank", "slot", "change_mw", "forecast_change_mw"
    )


def low_wind_spells(
    spark: SparkSession, data_dir: str, min_slots: int = MIN_SPELL_SLOTS
) -> DataFrame:
    """List each site's low-wind spells, during which other generation must cover the shortfall.

    A spell is a run of at least ``min_slots`` consecutive half hours below half the site's mean outturn.
    A half hour with missing outturn ends the spell.
    """
    outturn_df = checkpoint(
        read_site_series(spark, data_dir, "outturn")
        .filter(on_half_hour("slot"))
        .dropna()
    )
    site_means_df = outturn_df.groupBy("site_id").agg(
        F.avg("outturn").alias("usual_mw")
    )
    low_wind_df = (
        join_lookup(outturn_df, site_means_df, ["site_id"])
        .filter("outturn < usual_mw / 2")
        .drop("usual_mw")
    )
    # Gaps and islands: the slot index minus the position among a site's low-wind rows is constant within a spell.
    spell_id = period_index("slot", HALF_HOUR) - F.col("position")
    return (
        ChunkedSeries.by_calendar(low_wind_df, ["site_id"], "slot")
        .scan()
        .groupBy("site_id", spell_id.alias("spell"))
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.count("*").alias("slot_count"),
            F.avg("outturn").alias("mean_mw"),
        )
        .filter(F.col("slot_count") >= min_slots)
        .drop("spell")
    )
