"""Per-group Huber regression for many groups of any size.

MLlib fits one model at a time, which does not scale to thousands of groups. Here all groups are fitted
together, with the same solver and tolerance. Each pass over the points evaluates several candidate fits
per group and keeps the best. Newton's method and iteratively reweighted least squares (IRLS) each give a
search direction from that fit, and several step sizes along both produce the next candidates.

The initial candidate is the median-slope fit among local fits on shards of bounded size. It is close enough
to the optimum that few passes are needed, and converged groups are excluded from later passes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galebook.operators.joins import Lookup, join_lookup
from galebook.workspace import checkpoint

POINTS_PER_SHARD = 500_000
# A fit has converged when the actual or predicted relative decrease in loss is below this tolerance.
TOLERANCE = 1e-9

# The Newton step may overshoot, while the IRLS step is stable but small.
STEP_LENGTHS = {"newton": (1, 1 / 4, 1 / 16), "reweighted": (1, 4, 16, 64, 512)}


def fit_huber_regression(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    threshold: float,
    *,
    min_points: int = 2,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return ``point_count``, ``intercept``, ``slope``, ``mean_loss`` and ``passes`` for each ``key``.

    A group needs two distinct ``x`` values. The loss is quadratic for residuals up to ``threshold`` and linear beyond.
    """
    points = checkpoint(
        df.groupBy(key, F.col(x).alias("x"), F.col(y).alias("y")).agg(
            F.count("*").alias("n")
        )
    )
    pending = Lookup(
        _initial_candidates(points, key, threshold, min_points, points_per_shard), [key]
    )
    converged = []
    while True:
        evaluated = checkpoint(
            _with_next_candidates(
                _select_best_candidates(pending.join(points), key, threshold)
            )
        )
        fit_columns = (
            "point_count",
            "intercept",
            "slope",
            F.expr("loss / point_count AS mean_loss"),
        )
        converged.append(
            evaluated.where("done").select(
                key, *fit_columns, F.lit(len(converged) + 1).alias("passes")
            )
        )
        unconverged = evaluated.where("NOT done").selectExpr(
            key, "candidates", "centre", "scale", "loss AS last_loss"
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        pending = Lookup(unconverged, [key])
        if not converged[-1].isEmpty():
            points = checkpoint(pending.join(points, "left_semi"))


def _initial_candidates(
    points: DataFrame,
    key: str,
    threshold: float,
    min_points: int,
    points_per_shard: int,
) -> DataFrame:
    """Return each group's initial candidate, with a ``centre`` and ``scale`` for numerically stable moments of ``x``."""
    group_stats = points.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {points_per_shard}) AS shards"),
        F.expr("max(x) - min(x) AS scale"),
        F.expr(f"sum(n) >= {min_points} AS enough"),
    )
    eligible = join_lookup(points, group_stats.where("enough AND scale > 0"), [key])
    sharded = eligible.withColumn("shard", F.expr("pmod(xxhash64(x, y), shards)"))
    result_columns = ("scale", "intercept", "slope", "centre")

    def fit_shard(shard: pd.DataFrame) -> pd.DataFrame:
        centre = shard["x"].median()
        scale = shard["scale"].iloc[0]
        x, y, counts = (shard[name].to_numpy() for name in ("x", "y", "n"))
        centred_intercept, scaled_slope = _fit_shard(
            (x - centre) / scale, y, counts, threshold
        )
        params = {
            "intercept": centred_intercept - scaled_slope / scale * centre,
            "slope": scaled_slope / scale,
            "centre": centre,
        }
        return shard[[key, "scale"]].head(1).assign(**params)

    schema = StructType(
        [
            points.schema[key],
            *StructType.fromDDL(", ".join(f"{name} double" for name in result_columns)),
        ]
    )
    shard_fits = sharded.groupBy(key, "shard").applyInPandas(fit_shard, schema)
    group_fits = shard_fits.groupBy(key).agg(
        F.expr("collect_list(struct(slope, intercept, centre, scale)) AS lines")
    )
    median_fits = group_fits.selectExpr(
        key, "inline(slice(sort_array(lines), size(lines) div 2 + 1, 1))"
    )
    candidates = "array(struct(intercept, slope)) AS candidates"
    return median_fits.selectExpr(
        key, candidates, "centre", "scale", "double('inf') AS last_loss"
    )


def _select_best_candidates(points: DataFrame, key: str, threshold: float) -> DataFrame:
    """Select each group's candidate with the lowest ``loss``, with its gradient and Newton and IRLS weighted moments."""
    residuals = points.selectExpr("*", "inline(candidates)").selectExpr(
        "*",
        "(x - centre) / scale AS u",
        "y - intercept - slope * x AS r",
        f"least(abs(r), {threshold}) AS inner",
    )
    terms = {"point_count": "1", "loss": "inner * (abs(r) - inner / 2)"}
    terms |= {"pull": "sign(r) * inner", "turn": "sign(r) * inner * u"}
    weights = {
        "newton": f"int(abs(r) <= {threshold})",
        "reweighted": f"{threshold} / greatest(abs(r), {threshold})",
    }
    for method, weight in weights.items():
        terms |= {
            f"{method}_0": weight,
            f"{method}_1": f"{weight} * u",
            f"{method}_2": f"{weight} * u * u",
        }
    sums = residuals.groupBy(
        key, "centre", "scale", "last_loss", "intercept", "slope"
    ).agg(*(F.expr(f"sum(n * {term}) AS {name}") for name, term in terms.items()))
    return (
        sums.groupBy(key)
        .agg(F.min_by(F.struct("*"), "loss").alias("best"))
        .select("best.*")
    )


def _with_next_candidates(best_fits: DataFrame) -> DataFrame:
    """Solve the Newton and IRLS normal equations for the next candidates, and flag converged groups as ``done``."""
    candidates = ["struct(intercept, slope)"]
    for method, step_sizes in STEP_LENGTHS.items():
        determinant = f"({method}_0 * {method}_2 - {method}_1 * {method}_1)"
        best_fits = best_fits.selectExpr(
            "*",
            f"try_divide({method}_2 * pull - {method}_1 * turn, {determinant}) AS {method}_lift",
            f"try_divide({method}_0 * turn - {method}_1 * pull, {determinant}) AS {method}_rise",
        )
        for step_size in step_sizes:
            intercept = f"intercept + {step_size}D * ({method}_lift - {method}_rise / scale * centre)"
            candidates.append(
                f"struct({intercept} AS intercept, slope + {step_size}D * {method}_rise / scale AS slope)"
            )
    stop_conditions = [
        f"abs({method}_lift * pull + {method}_rise * turn) <= {TOLERANCE} * loss"
        for method in STEP_LENGTHS
    ]
    return best_fits.withColumns(
        {
            "candidates": F.expr(
                f"array_distinct(filter(array({', '.join(candidates)}), c -> c.slope IS NOT NULL))"
            ),
            "done": F.expr(
                f"loss >= last_loss * (1 - {TOLERANCE}) OR ({' AND '.join(stop_conditions)}) IS TRUE"
            ),
        }
    )


def _fit_shard(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, threshold: float
) -> np.ndarray:
    """Fit one shard's intercept and slope by IRLS, doubling each step while the loss decreases."""

    def compute_loss(params: np.ndarray) -> float:
        abs_residuals = np.abs(y - params[0] - params[1] * x)
        clipped = np.minimum(abs_residuals, threshold)
        return np.average(clipped * (abs_residuals - clipped / 2), weights=counts)

    def fit_least_squares(weights: np.ndarray) -> np.ndarray:
        mean_x = np.average(x, weights=weights)
        mean_y = np.average(y, weights=weights)
        sxx = np.sum(weights * (x - mean_x) ** 2)
        slope = np.sum(weights * (x - mean_x) * (y - mean_y)) / sxx if sxx else 0.0
        return np.array([mean_y - slope * mean_x, slope])

    params = fit_least_squares(counts)
    loss, previous_loss = compute_loss(params), np.inf
    while loss < previous_loss:
        previous_loss = loss
        step = (
            fit_least_squares(
                counts / np.maximum(np.abs(y - params[0] - params[1] * x), threshold)
            )
            - params
        )
        while (trial_loss := compute_loss(params + step)) < loss:
            params, loss, step = params + step, trial_loss, 2 * step
    return params
