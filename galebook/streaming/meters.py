"""Streaming jobs for the wind farms' meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import HALF_HOUR, HOUR, half_hour_start, interval
from galebook.operators.interpolate import interpolate_between_neighbours
from galebook.operators.series import ChunkedSeries
from galebook.sinks.merging import merge_aggregates, append, get_new_rows, upsert
from galebook.sinks.table import Table, by_day
from galebook.sources.datasets import stream_dataset
from galebook.sources.feed import SITE_SLOT
from galebook.sources.meters import READING_ORDER, clean_readings
from galebook.streaming.job import StreamJob
from galebook.streaming.known_days import MeterCoverage
from galebook.workspace import checkpoint

ALLOWED_DELAY = 2 * HOUR
SILENCE_THRESHOLD = HALF_HOUR


class GapFills(StreamJob):
    """Interpolate missing readings that have a non-null reading on both sides.

    Open gaps stay in the readings table indefinitely. Each site's meter coverage determines
    which date ranges to reprocess for a batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.readings = Table(
            spark, f"{self.folder}/gap_readings", ["reading_id"], by_day("read_at")
        )
        self.days = MeterCoverage(spark, f"{self.folder}/gap_days")
        self.fills = Table(
            spark, f"{self.folder}/gap_fills", ["reading_id"], by_day("read_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        cleaned_df = clean_readings(batch_df)
        append(self.readings, get_new_rows(self.readings, cleaned_df))
        affected_df = self.days.around(cleaned_df, self.readings, "read_at")
        upsert(self.fills, self._closed_gaps(affected_df))

    def read(self) -> DataFrame:
        return self.fills.read()

    @staticmethod
    def _closed_gaps(readings_df: DataFrame) -> DataFrame:
        marked_df = readings_df.withColumn(
            "known_id", F.expr("if(power_mw IS NULL, NULL, reading_id)")
        )
        series = ChunkedSeries.by_rank(marked_df, ["site_id", "stretch"], READING_ORDER)
        missing_df = series.scan(neighbours=["power_mw", "known_id"]).filter(
            "power_mw IS NULL"
        )
        return missing_df.dropna(subset=["previous_known_id", "next_known_id"]).select(
            "reading_id",
            "site_id",
            "read_at",
            F.col("previous_known_id").alias("before_id"),
            F.col("next_known_id").alias("after_id"),
            interpolate_between_neighbours("power_mw").alias("power_mw"),
        )


def stream_gap_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream meter readings, interpolate nulls between two non-null readings, and upsert them into ``gap_fills``.

    ``before_id`` and ``after_id`` identify those two readings. A gap produces no rows until it is closed,
    and a late reading inside the gap updates them.
    """
    return GapFills(spark, out_dir).catch_up(
        stream_dataset(spark, data_dir, "meter_readings")
    )


class HalfHourPower(StreamJob):
    """Aggregate power per site and half hour. Late readings are counted and stored separately."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.readings = Table(
            spark, f"{self.folder}/counted_readings", ["reading_id"], by_day("read_at")
        )
        self.late_readings = Table(
            spark, f"{self.folder}/late_readings", layout=by_day("received_at")
        )
        self.half_hours = Table(
            spark, f"{self.folder}/half_hour_power", SITE_SLOT, by_day("slot")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = get_new_rows(self.readings, clean_readings(batch_df, "received_at"))
        is_late = F.col("received_at") - F.col("read_at") > interval(ALLOWED_DELAY)
        append(self.late_readings, new_df.filter(is_late), batch_id)
        on_time_power = F.when(~is_late, F.col("power_mw"))
        metrics_df = new_df.select(
            "site_id",
            half_hour_start("read_at").alias("slot"),
            is_late.cast("long").alias("late_count"),
            on_time_power.isNotNull().cast("long").alias("value_count"),
            on_time_power.alias("sum_mw"),
            on_time_power.alias("max_mw"),
        )
        agg_funcs = {
            "late_count": F.sum,
            "value_count": F.sum,
            "sum_mw": F.sum,
            "max_mw": F.max,
        }
        merge_aggregates(self.half_hours, metrics_df, agg_funcs, batch_id)
        # Write the readings last so that a batch retried before this write still treats them as new.
        append(self.readings, new_df.select("reading_id", "read_at"))

    def read(self) -> DataFrame:
        return self.half_hours.read().selectExpr(
            *SITE_SLOT,
            "late_count",
            "value_count",
            "try_divide(sum_mw, value_count) AS mean_mw",
            "max_mw",
        )


def stream_half_hour_power(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream meter readings and maintain mean and peak power per site and half hour in ``half_hour_power``.

    A reading received more than two hours after its event time is excluded from both. It is counted in
    ``late_count`` and stored in ``late_readings``. Lateness therefore depends only on the reading, not
    on the batch it arrives in.
    """
    return HalfHourPower(spark, out_dir).catch_up(
        stream_dataset(spark, data_dir, "meter_readings")
    )


class MeterSilences(StreamJob):
    """Detect periods of more than half an hour in which a site's meter reported no valid value.

    Only the first and last reading times in each half-hour slot are stored, not the readings. A silence
    lies between two such slots, and only the date ranges around a batch are rescanned.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.heard = Table(
            spark, f"{self.folder}/heard_half_hours", SITE_SLOT, by_day("slot")
        )
        self.days = MeterCoverage(spark, f"{self.folder}/heard_days")
        self.silences = Table(
            spark, f"{self.folder}/meter_silences", SITE_SLOT, by_day("slot")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        valid_df = clean_readings(batch_df).filter("power_mw IS NOT NULL")
        times_df = valid_df.selectExpr("site_id", "read_at AS first", "read_at AS last")
        merge_aggregates(
            self.heard,
            times_df.withColumn("slot", half_hour_start("first")),
            {"first": F.min, "last": F.max},
        )
        affected_df = self.days.around(valid_df, self.heard, "slot")
        slots_df = ChunkedSeries.by_calendar(
            affected_df, ["site_id", "stretch"], "slot"
        ).scan(neighbours=["first"])
        gaps_df = checkpoint(
            slots_df.selectExpr(
                *SITE_SLOT, "last AS silent_from", "next_first AS silent_to"
            ).dropna()
        )
        exceeds_threshold = F.col("silent_to") - F.col("silent_from") > interval(
            SILENCE_THRESHOLD
        )
        upsert(self.silences, gaps_df.filter(exceeds_threshold), remove=gaps_df)

    def read(self) -> DataFrame:
        return (
            self.silences.read()
            .drop("slot")
            .withColumn("seconds", F.expr("bigint(silent_to - silent_from)"))
        )


def stream_meter_silences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream meter readings and report gaps of more than half an hour between consecutive valid values.

    These indicate a failing meter or connection. A late reading shortens, splits or removes the gap
    that it falls in.
    """
    return MeterSilences(spark, out_dir).catch_up(
        stream_dataset(spark, data_dir, "meter_readings")
    )
