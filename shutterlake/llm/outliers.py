"""Robust Mahalanobis distances from minimum-covariance-determinant (MCD) estimates, for any number of groups.

A group's MCD estimate is the mean and covariance of the subset, a fixed fraction of its rows, whose covariance has the
smallest determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999): refitting to the
rows nearest the current estimate lowers the determinant. Each step is one aggregation over all rows of all groups. It
sums moments per narrow distance band and selects bands in order of increasing distance, weighting the last one
fractionally, so a group's rows are never sorted or collected.

Features should be scaled to roughly unit standard deviation, which the initial estimates and the ridge term assume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    struct,
    when,
)

from shutterlake.llm.batches import arrow_schema
from shutterlake.llm.corpus import write_working_table
from shutterlake.operators.joins import skew_safe_join

# Fraction of each group's rows used for the fit; the remainder may be outliers.
SUPPORT_FRACTION = 0.6
# A search has converged once a step lowers the log-determinant by less than this.
TOLERANCE = 0.1
# Number of bands per doubling of the squared distance.
NUM_BANDS = 8
# Added to every variance solely to keep the covariance invertible when a group has fewer rows than features.
RIDGE = 1e-6

MODEL_SCHEMA = "pool string, start int, rows long, center array<double>, precision array<double>, log_det double, gain double"
ESTIMATE_SCHEMA = "pool string, center array<double>, precision array<double>"


def fit_mcd(
    points_df: DataFrame,
    dimensions: int,
    support: float = SUPPORT_FRACTION,
    min_rows: int = 1,
) -> DataFrame:
    """Fit an MCD estimate to the points ``x`` of each ``pool`` that has at least ``min_rows`` rows.

    Returns ``rows``, ``center``, ``precision`` (the inverse covariance in row-major order) and ``log_det`` per pool.
    One search starts from the mean and covariance of all rows, and another from the rows nearest the medians; the
    estimate with the smaller determinant is kept. ``points_df`` is scanned once per step.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and less than all.")
    unconverged_df = write_working_table(
        _initial_estimates(points_df, dimensions, min_rows)
    )
    step_dfs = []
    while not step_dfs or not unconverged_df.isEmpty():
        step_dfs.append(
            write_working_table(
                _concentration_step(points_df, unconverged_df, dimensions, support)
            )
        )
        unconverged_df = step_dfs[-1].filter(col("gain") >= TOLERANCE)
    sort_key = struct(F.round("log_det", 9), "start", "gain")
    best_model = min_by(struct("rows", "center", "precision", "log_det"), sort_key)
    return (
        reduce(DataFrame.union, step_dfs)
        .groupBy("pool")
        .agg(best_model.alias("best"))
        .select("pool", "best.*")
    )


def shrink_estimates(
    models_df: DataFrame, parents_df: DataFrame, dimensions: int, prior_rows: float
) -> DataFrame:
    """Shrink each estimate towards that of its ``parent`` pool, which is weighted as ``prior_rows`` observations.

    The result has the mean and covariance of the mixture, so it moves smoothly from the parent's estimate to the
    pool's own as the pool grows.
    """
    schema = arrow_schema(ESTIMATE_SCHEMA)

    def shrink_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            center, parent_center, precision, parent_precision = (
                batch[name].flatten().to_numpy().reshape(len(batch), dimensions, -1)
                for name in ("center", "parent_center", "precision", "parent_precision")
            )
            num_rows, delta = (
                batch["rows"].to_numpy()[:, None, None],
                center - parent_center,
            )
            weight = num_rows / (num_rows + prior_rows)
            covariance = weight * np.linalg.inv(precision) + (1 - weight) * (
                np.linalg.inv(parent_precision) + weight * delta @ delta.mT
            )
            columns = (
                list(param.reshape(len(batch), -1))
                for param in (parent_center + weight * delta, np.linalg.inv(covariance))
            )
            yield pa.record_batch([batch["pool"], *columns], schema=schema)

    parents_df = parents_df.selectExpr(
        "pool AS parent", "center AS parent_center", "precision AS parent_precision"
    )
    return skew_safe_join(models_df, parents_df, ["parent"]).mapInArrow(
        shrink_batches, ESTIMATE_SCHEMA
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(dof: int, value: float) -> float:
    """Evaluate the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(2 * x) + 100)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(dof: int, probability: float) -> float:
    low, high = 0.0, 4.0 * dof + 200
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(dof, mid) < probability else (low, mid)
        )
    return high


def _initial_estimates(
    points_df: DataFrame, dimensions: int, min_rows: int
) -> DataFrame:
    # Round before taking the median, because the aggregation buffer holds one count per distinct value.
    centers = [
        array(*(expr(agg_template.format(f"x[{i}]")) for i in range(dimensions)))
        for agg_template in ("avg({})", "median(rint(16 * {}) / 16)")
    ]
    pools_df = points_df.groupBy("pool").agg(
        count("*").alias("rows"), array(*centers).alias("centers")
    )
    return pools_df.filter(col("rows") >= min_rows).select(
        "pool",
        "rows",
        posexplode("centers").alias("start", "center"),
        lit(np.eye(dimensions).ravel().tolist()).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _concentration_step(
    points_df: DataFrame, models_df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    group_cols = ["pool", "start", "rows", "log_det"]
    feature_pairs = list(combinations_with_replacement(range(dimensions), 2))
    moments = [f"x[{i}]" for i in range(dimensions)] + [
        f"x[{i}] * x[{j}]" for i, j in feature_pairs
    ]

    band = floor(
        NUM_BANDS * log2(greatest(squared_mahalanobis(dimensions), lit(1e-3)))
    ).alias("band")
    bands_df = (
        skew_safe_join(points_df, models_df, ["pool"])
        .groupBy(*group_cols, band)
        .agg(
            count("*").alias("size"),
            *(expr(f"sum({moment}) AS m{k}") for k, moment in enumerate(moments)),
        )
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("band")
    ) - col("size")
    is_classical_start = (col("start") == 0) & (col("log_det") == math.inf)
    subset_size = when(is_classical_start, col("rows")).otherwise(
        ceil(support * col("rows"))
    )
    weighted_df = bands_df.withColumn(
        "weight",
        least((subset_size - preceding_rows) / col("size"), lit(1.0)) / subset_size,
    )
    means = expr(
        f"array({', '.join(f'sum(weight * m{k})' for k in range(len(moments)))}) AS means"
    )
    subsets_df = weighted_df.filter("weight > 0").groupBy(*group_cols).agg(means)

    # Truncating a normal distribution to its central ``support`` fraction shrinks the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        dimensions + 2, chi_square_quantile(dimensions, support)
    )
    schema = arrow_schema(MODEL_SCHEMA)

    def fit_from_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.array(feature_pairs).T
        for batch in filter(len, batches):
            center, products = np.hsplit(
                batch["means"].flatten().to_numpy().reshape(len(batch), -1),
                [dimensions],
            )
            scatter = np.empty((len(batch), dimensions, dimensions))
            scatter[:, left, right] = scatter[:, right, left] = (
                products - center[:, left] * center[:, right]
            )
            covariance = consistency_factor * scatter + RIDGE * np.eye(dimensions)
            log_det = np.linalg.slogdet(covariance).logabsdet
            estimates = {
                "center": list(center),
                "precision": list(np.linalg.inv(covariance).reshape(len(batch), -1)),
                "log_det": log_det,
                "gain": batch["log_det"].to_numpy() - log_det,
            }
            yield pa.record_batch(
                {name: batch[name] for name in group_cols} | estimates, schema
            )

    return subsets_df.mapInArrow(fit_from_moments, MODEL_SCHEMA)
