"""Evaluate the models on held-out data and against brute-force reference fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from galebook.models import (
    acceptance,
    calibration,
    gap_fill,
    outturn,
    shapes,
    unusual_orders,
)
from galebook.models.huber import fit_huber_regression
from galebook.models.registry import latest_version, save_version
from galebook.models.training import DEFAULT_CUTOFF
from galebook.schemas import LATEST, OUTTURN, SLOT
from galebook.sinks.targets import FolderTarget
from galebook.sources.feed import MEASURES, read_site_series
from galebook.sources.meters import read_readings
from galebook.sources.views_sql import ORDERS_CTE, SERIES_CTE, trading_block
from tests.awkward import generate_edge_case_datasets, write_datasets
from tests.compare import assert_same_rows, run_sql
from tests.series import at


def join_ground_truth(predictions, truth_sql, data_dir, join_keys):
    """Join predictions to the ground truth, asserting a one-to-one match and no null predictions."""
    predicted = predictions.toArrow().to_pandas()
    truth = run_sql(truth_sql, data_dir).to_pandas()
    assert not predicted.isna().any(axis=None)
    joined = truth.merge(predicted, on=join_keys, validate="one_to_one")
    assert len(joined) == len(truth) == len(predicted)
    return joined


def join_slot_ground_truth(predictions, data_dir):
    holdout_sql = f"WITH {SERIES_CTE} SELECT * FROM series WHERE slot >= '{DEFAULT_CUTOFF}' AND latest IS NOT NULL"
    return join_ground_truth(
        predictions, holdout_sql, data_dir, ["site_id", "slot"]
    ).dropna(subset="outturn")


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
    ).mean()


def min_huber_loss(x, y):
    residuals = np.zeros(len(x))
    for _ in range(1000):
        weights = np.sqrt(1 / np.maximum(np.abs(residuals), 5))
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=weights), x)
    return huber_loss(residuals)


def test_outturn_model_beats_the_latest_forecast(spark, sample_dir):
    rows = join_slot_ground_truth(outturn.outturn_model(spark, sample_dir), sample_dir)
    assert (rows.predicted_mw >= 0).all()
    assert (rows.predicted_mw - rows.outturn).abs().mean() <= 0.75 * (
        rows.latest - rows.outturn
    ).abs().mean()


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(
    spark, sample_dir
):
    rows = join_slot_ground_truth(
        outturn.outturn_interval_model(spark, sample_dir), sample_dir
    )
    assert (rows.low_mw <= rows.high_mw).all()
    assert 0.70 <= rows.outturn.between(rows.low_mw, rows.high_mw).mean() <= 0.92
    assert (rows.high_mw - rows.low_mw).mean() <= rows.outturn.mean() / 2


def test_features_do_not_leak_last_hour_outturn(make):
    def build_features(outturns):
        rows = [
            (1, at(step / 2), 50.0, 50.0 + step, mw) for step, mw in enumerate(outturns)
        ]
        series = make(
            "site_id long, slot timestamp_ntz, initial double, latest double, outturn double",
            rows,
        )
        return (
            outturn.outturn_features(series)
            .select("slot", "forecast", "features")
            .sort("slot")
            .collect()
        )

    assert build_features([40.0] * 8 + [45.0, 45.0]) == build_features(
        [40.0] * 8 + [0.0, 90.0]
    )


def test_execution_model_ranks_executed_orders_first(spark, sample_dir):
    holdout_sql = f"WITH {ORDERS_CTE} SELECT record_id, volume FROM archived WHERE delivery_start >= '{DEFAULT_CUTOFF}'"
    rows = join_ground_truth(
        acceptance.order_execution_model(spark, sample_dir),
        holdout_sql,
        sample_dir,
        "record_id",
    )
    assert rows.probability.between(0, 1).all()
    executed, unexecuted = (
        rows.probability[mask].to_numpy()
        for mask in (rows.volume > 0, rows.volume <= 0)
    )
    assert (np.sign(executed[:, None] - unexecuted).mean() + 1) / 2 >= 0.85


def test_volume_model_beats_fixed_execution_rate_baseline(spark, sample_dir):
    volume_sql = f"""
        WITH {ORDERS_CTE}
        SELECT delivery_start, sum(coalesce(volume, 0)) AS actual, sum(list_sum([0, V1, V2, V3, V4])) AS offered
        FROM archived WHERE delivery_start COMPARED '{DEFAULT_CUTOFF}' GROUP BY ALL"""
    train = run_sql(volume_sql.replace("COMPARED", "<"), sample_dir).to_pandas()
    predictions = acceptance.executed_volume_model(spark, sample_dir)
    rows = join_ground_truth(
        predictions, volume_sql.replace("COMPARED", ">="), sample_dir, "delivery_start"
    )
    baseline = rows.offered * train.actual.sum() / train.offered.sum()
    assert np.allclose(rows.offered_mw, rows.offered)
    assert (rows.predicted_mw - rows.actual).abs().mean() <= 0.85 * (
        baseline - rows.actual
    ).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict(holdout_volume):
        datasets = generate_edge_case_datasets()
        for order in datasets["order_records"]:
            if (order["DeliveryStart"] or "").strip().startswith("2022"):
                order.update(ExecutedVolume=holdout_volume, TradeID=holdout_volume)
        return acceptance.order_execution_model(
            spark, write_datasets(tmp_path / holdout_volume, datasets)
        )

    assert_same_rows(predict("0"), predict("99"))


def test_partially_saved_model_is_never_loaded(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        latest_version(spark, out_dir)
    with save_version(spark, out_dir, {"level": 1.0}) as version_dir:
        pass
    with pytest.raises(RuntimeError), save_version(spark, out_dir, {"level": 2.0}):
        raise RuntimeError
    assert latest_version(spark, out_dir) == (version_dir, {"level": 1.0})


def test_robust_calibration_minimizes_huber_loss(spark, sample_dir):
    points_sql = (
        "SELECT site_id, latest AS x, outturn AS y FROM series WHERE x + y IS NOT NULL"
    )
    sites = (
        run_sql(f"WITH {SERIES_CTE} {points_sql}", sample_dir)
        .to_pandas()
        .groupby("site_id")
    )
    fits = calibration.robust_site_calibration(spark, sample_dir).collect()
    assert {fit.site_id for fit in fits} == {
        site for site, rows in sites if len(rows) >= 48 and rows.x.nunique() > 1
    }
    for site, count, intercept, slope, loss in fits:
        x, y = sites.get_group(site)[["x", "y"]].to_numpy().T
        assert (count, loss) == pytest.approx(
            (len(x), huber_loss(y - intercept - slope * x))
        )
        assert loss <= 1.001 * min_huber_loss(x, y)


def test_sharded_huber_regression_matches_reference_fit(make):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 200, 600)
    y = np.where(rng.random(600) < 0.1, 0, 3 + 0.8 * x + rng.normal(0, 3, 600))
    rows = [(1, *point) for point in zip(x, y, strict=True)] + [
        (2, 7.0, 1.0),
        (2, 7.0, 2.0),
    ]
    (fit,) = fit_huber_regression(
        make("key int, x double, y double", rows),
        "key",
        "x",
        "y",
        5,
        points_per_shard=99,
    ).collect()
    assert fit.mean_loss == pytest.approx(huber_loss(y - fit.intercept - fit.slope * x))
    assert fit.mean_loss <= (1 + 1e-8) * min_huber_loss(x, y)


@pytest.mark.parametrize("offset", [0, 1e9])
def test_sharded_huber_regression_converges_quickly_with_outliers(make, offset):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 200, 900)
    y = np.where(rng.random(900) < 0.2, 0, 3 + 0.8 * x + rng.normal(0, 9, 900))
    x[:25] *= 100
    points = make(
        "key int, x double, y double",
        [(1, *point) for point in zip(x + offset, y, strict=True)],
    )
    (fit,) = fit_huber_regression(
        points, "key", "x", "y", 5, points_per_shard=60
    ).collect()
    assert fit.mean_loss <= 1.00001 * min_huber_loss(x, y) and fit.passes <= 12


def test_calibration_slope_is_stable_with_large_and_overflowing_forecasts(
    spark, tmp_path
):
    slots = [f"{at(n / 2):%d/%m/%Y %H:%M}" for n in range(48 * 4)]
    rows = [
        {
            "row_id": n,
            "site_id": 1,
            SLOT: slot,
            LATEST: str(10**9 + n % 7),
            OUTTURN: str(n % 7 * 2),
        }
        for n, slot in enumerate(slots)
    ]
    rows[5][LATEST] = "9" * 400
    data_dir = write_datasets(tmp_path, {"site_forecast_raw": rows})
    for job in (
        calibration.walk_forward_calibration,
        calibration.robust_site_calibration,
    ):
        slopes = job(spark, data_dir).toArrow()["slope"].to_pylist()
        assert slopes and slopes == pytest.approx([2] * len(slopes))


def test_prediction_interval_widens_with_large_errors(make):
    rows = [
        (1, at(step / 2), 50.0, 50.0, 500.0 if step % 4 == 0 else 50.0)
        for step in range(400)
    ]
    features = outturn.outturn_features(
        make(
            "site_id long, slot timestamp_ntz, initial double, latest double, outturn double",
            rows,
        )
    )
    assert outturn.OutturnModel.fit(features).high_error > 5


def test_smoothed_bias_matches_pandas_ewm_at_minute_frequency(make):
    errors = pd.Series(np.random.default_rng(0).integers(-50, 900, 25_000), dtype=float)
    rows = [(1, at(minute / 60), error, 0.0) for minute, error in enumerate(errors)]
    points = make(
        "site_id long, slot timestamp_ntz, latest double, outturn double", rows
    )
    bias = calibration.smoothed_bias(points).sort("slot").toArrow()["bias"]
    assert np.allclose(bias, errors.ewm(alpha=1 / 16, adjust=False).mean(), rtol=1e-10)


def test_clusters_are_compact_and_centroids_are_saved(spark, sample_dir, out_dir):
    daily_shapes_sql = f"""
        WITH {SERIES_CTE},
        blocks AS (
            SELECT site_id, (slot + INTERVAL 1 HOUR)::DATE AS trading_day, {trading_block("slot")} AS block,
                avg(outturn) AS mw
            FROM series GROUP BY ALL)
        SELECT site_id, trading_day, list(mw ORDER BY block) AS means
        FROM blocks GROUP BY ALL HAVING count(mw) = 6 AND max(mw) > 0"""
    clustered = shapes.cluster_daily_wind_shapes(spark, sample_dir, out_dir)
    rows = join_ground_truth(
        clustered, daily_shapes_sql, sample_dir, ["site_id", "trading_day"]
    )
    points = np.stack([means / means.max() for means in rows.means])
    labels = rows.cluster_id.to_numpy() - 1
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    stored = (
        FolderTarget(spark, out_dir)
        .read("mean_wind_shapes")
        .sort("cluster_id")
        .collect()
    )
    assert np.allclose([row[2:] for row in stored], centroids)


def test_gap_fill_model_beats_linear_interpolation_on_masked_days(spark, sample_dir):
    series = read_site_series(spark, sample_dir, *MEASURES)
    is_masked = F.dayofyear("slot") % 5 == 0
    with_gaps = series.withColumn("outturn", F.when(~is_masked, F.col("outturn")))
    grid = gap_fill.grid_with_signals(with_gaps, read_readings(spark, sample_dir))
    truth = series.where(is_masked).selectExpr("site_id", "slot", "outturn AS truth")
    df = (
        gap_fill.fill_gaps(grid, gap_fill.fit_signals(grid))
        .join(truth, ["site_id", "slot"])
        .dropna()
    )
    count, mae, linear_mae = df.selectExpr(
        "count(*)", "avg(abs(outturn - truth))", "avg(abs(line_mw - truth))"
    ).first()
    assert count > 1000
    assert mae < 0.6 * linear_mae


def test_anomalous_orders_rank_highest_with_expected_top_feature(spark, tmp_path):
    base = {
        "Portfolio": "A",
        "OrderEntryTime": str(at(0)),
        "DeliveryStart": str(at(24)),
        "DeliveryEnd": str(at(28)),
    }
    orders = [base | {"P1": 10.0 + i % 3, "V1": 20.0 + i % 5} for i in range(200)]
    # Large bids are normal for portfolio B, so they should not score as anomalies.
    orders += [order | {"Portfolio": "B", "V1": 2000.0} for order in orders[:100]]
    anomalies = {
        "price": {"P1": 900.0},
        "volume": {"V1": 2000.0},
        "lead_time": {"OrderEntryTime": str(at(23.9))},
    }
    orders += [{}, *(orders[0] | overrides for overrides in anomalies.values())]
    records = [
        order | {"record_id": record_id} for record_id, order in enumerate(orders)
    ]
    scores = unusual_orders.unusual_order_scores(
        spark, write_datasets(tmp_path, {"order_records": records})
    )
    ranked = scores.sort(F.desc("score")).select("record_id", "main_trait").collect()
    assert len(ranked) == len(records)
    assert sorted(ranked[:3]) == list(enumerate(anomalies, len(records) - 3))
