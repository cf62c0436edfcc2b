"""Least-squares regression. Spark aggregates the rows into a few moments, which determine the fit exactly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    datediff,
    expm1,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
)

from reelrank.functions.dates import MICROS_PER_DAY, micros_between, utc_day
from reelrank.operators.ranking import counters
from reelrank.operators.readings import READING_ORDER
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS
from reelrank.sources.scratch import checkpointed

RANK_FEATURES = ("age_days", "views", "likes", "dislikes")
_MIN_OBSERVED_DAYS = 7
# Features whose correlation matrix has an eigenvalue below this are linearly dependent.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def has_valid_counters() -> Column:
    """Check that views, likes and dislikes are all non-null and non-negative."""
    views, likes, dislikes = counters()
    return (views >= 0) & (likes >= 0) & (dislikes >= 0)


def _is_non_constant(column: str) -> Column:
    """Return an aggregate that checks whether values differ. A constant's computed variance may not be exactly 0."""
    return F.min(column) < F.max(column)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearFit | None:
    """Fit ``target`` by ordinary least squares in one pass. Return ``None`` if the solution is not unique."""
    columns = [*features, target]
    covariances = (
        array(*(covar_pop(feature, other) for other in columns)) for feature in features
    )
    non_constant = array(*map(_is_non_constant, features))
    means = array(*map(avg, columns))
    count, non_constant, means, moments = df.agg(
        F.count("*"), non_constant, means, array(*covariances)
    ).first()
    if count <= len(features) or not all(non_constant):
        return None
    feature_cov = np.array(moments)[:, :-1]
    target_cov = np.array(moments)[:, -1]
    stddev = np.sqrt(np.diag(feature_cov))
    correlation = feature_cov / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, target_cov / stddev) / stddev
    return LinearFit(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(features, weights.tolist(), strict=True)),
    )


def view_growth(videos: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the first-reading features and subsequent ``growth`` of each video observed for at least a week."""
    valid_readings = readings.filter(
        isnotnull("video_id") & isnotnull("ts_stats_update") & has_valid_counters()
    )
    reading = struct(*READING_ORDER, *RANKING_COUNTER_COLUMNS)
    endpoints = valid_readings.groupBy("video_id").agg(
        F.min(reading).alias("first"), F.max(reading).alias("last")
    )
    elapsed_micros = micros_between("first.ts_stats_update", "last.ts_stats_update")
    publish_times = videos.select("video_id", "ts_video_published").dropna()
    views_gained = greatest(col("last.stats_views") - col("first.stats_views"), lit(0))
    return (
        endpoints.filter(elapsed_micros >= _MIN_OBSERVED_DAYS * MICROS_PER_DAY)
        .join(publish_times, "video_id")
        .select(
            datediff(
                utc_day("first.ts_stats_update"), utc_day("ts_video_published")
            ).alias("age_days"),
            *(
                log1p(f"first.{name}").alias(name.removeprefix("stats_"))
                for name in RANKING_COUNTER_COLUMNS
            ),
            log1p(views_gained / (elapsed_micros / MICROS_PER_DAY)).alias("growth"),
        )
    )


def learn_rank_weights(videos: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each ``feature``'s regression ``weight`` for view growth, or no rows if there is no unique fit."""
    training_df = checkpointed(view_growth(videos, readings))
    fit = fit_least_squares(training_df, RANK_FEATURES, "growth")
    model = fit or LinearFit(0.0, {})
    coefficients = (
        struct(lit(name).alias("feature"), lit(weight).alias("weight"))
        for name, weight in {**model.weights, "intercept": model.intercept}.items()
    )
    residual = col("growth") - model.prediction()
    metrics = training_df.agg(
        F.count("*").alias("videos"), sqrt(avg(residual * residual)).alias("rmse")
    )
    return metrics.filter(lit(fit is not None)).select(
        inline(array(*coefficients)), "videos", "rmse"
    )


def impute_hidden_likes(videos: DataFrame) -> DataFrame:
    """Impute null likes and dislikes from views using log-log linear regression."""
    targets = {"likes_estimate": "stats_likes", "dislikes_estimate": "stats_dislikes"}
    log_views = log1p("stats_views")
    regressions = (
        array(
            regr_intercept(log1p(counter), log_views),
            regr_slope(log1p(counter), log_views),
        ).alias(counter)
        for counter in targets.values()
    )
    training_df = videos.filter(has_valid_counters())
    fit = training_df.agg(
        F.count("*").alias("videos"),
        _is_non_constant("stats_views").alias("exists"),
        *regressions,
    ).first()

    def impute(counter: str) -> Column:
        observed, (intercept, slope) = col(counter).cast("double"), fit[counter]
        if not fit["exists"] or slope is None:
            return observed
        return coalesce(
            observed, greatest(expm1(intercept + slope * log_views), lit(0.0))
        )

    needs_imputation = (col("stats_views") >= 0) & (
        isnull("stats_likes") | isnull("stats_dislikes")
    )
    return videos.filter(needs_imputation).select(
        "video_id",
        *(impute(counter).alias(name) for name, counter in targets.items()),
        lit(fit["videos"]).cast("bigint").alias("training_videos"),
    )
