"""Forecast a year of monthly crash counts per council from earlier years.

A forecast is the product of three factors: the expected total across councils, the council's share
of that total, and the month's share of the council's year. A small council's history is mostly
noise, so its drift and seasonality are shrunk towards the pooled estimates.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.learning.evaluation import Backtest
from kerbstone.operators.rows import drop_null_rows
from kerbstone.session import materialize

log = logging.getLogger(__name__)

# Exponential decay factor: a year's weight relative to the following year.
_DISCOUNT = 0.85
_LEVEL_YEARS = 3
# A council's share is expected to drift by about 1% a year.
_DRIFT_PRECISION = 1 / 0.01**2
# Crash count at which a council's own seasonality has the same weight as the pooled seasonality.
_SEASON_PRIOR_CRASHES = 5_000


class _PooledEstimates(NamedTuple):
    """Estimates pooled across councils. Age is the number of years before the forecast year."""

    next_total: float
    season: list[float]
    volume: float
    mean_age: float
    age_variance: float


def backtest(crash: DataFrame, year: int = 2025) -> Backtest:
    """Forecast a held-out year, alongside the actuals for that year and the previous one.

    The metric is the sum of squared errors. The seasonal naive baseline repeats the previous year.
    """
    counts = materialize(
        drop_null_rows(crash, "lga_name")
        .groupBy("lga_name", F.expr(f"{year}L - crash_year AS age"), "crash_month")
        .agg(row_count("crashes"))
    ).where("crash_month BETWEEN 1 AND 12")
    discounted = f"if(age > 0, crashes * pow({_DISCOUNT}D, age), 0)"
    counts = counts.withColumn("volume", F.expr(discounted))

    forecasts = materialize(_forecast(counts, _fit_pooled(counts)))
    errors = forecasts.selectExpr(
        "sum(pow(forecast_crashes - actual_crashes, 2))",
        "sum(pow(last_year_crashes - actual_crashes, 2))",
    ).first()
    log.info("Squared error for %d: model %s, baseline %s", year, *errors)
    return Backtest(forecasts, *errors)


def _fit_pooled(counts: DataFrame) -> _PooledEstimates:
    history = (
        counts.where("volume > 0")
        .groupBy("age")
        .pivot("crash_month", list(range(1, 13)))
    )
    by_year = np.array(sorted(history.sum("crashes").fillna(0).collect()))
    if not len(by_year):
        return _PooledEstimates(
            next_total=0.0, season=[1 / 12] * 12, volume=1.0, mean_age=0, age_variance=0
        )

    ages, monthly = by_year[:, 0], by_year[:, 1:]
    totals = monthly.sum(axis=1)
    volumes = totals * _DISCOUNT**ages
    # Medians are robust to one outlier year, and volume weights limit the effect of sparse years.
    weights = np.minimum(volumes[:-1], volumes[1:]) * (np.diff(ages) == 1)
    growth = (
        _weighted_median(totals[:-1] / totals[1:], weights) if weights.any() else 1.0
    )
    recent = slice(_LEVEL_YEARS)
    next_total = _weighted_median(
        totals[recent] * growth ** ages[recent], volumes[recent]
    )

    seasonal = _DISCOUNT**ages @ monthly + 1
    mean_age = np.average(ages, weights=volumes)
    moments = (
        volumes.sum(),
        mean_age,
        np.average((ages - mean_age) ** 2, weights=volumes),
    )
    return _PooledEstimates(
        next_total, (seasonal / seasonal.sum()).tolist(), *map(float, moments)
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _forecast(counts: DataFrame, pooled: _PooledEstimates) -> DataFrame:
    council_stats = (
        counts.where("age > 0")
        .groupBy("lga_name")
        .agg(
            F.expr("sum(volume) AS volume"),
            F.expr(f"sum(volume * ({pooled.mean_age}D - age)) AS recency"),
        )
        .withColumn("crash_month", F.expr("explode(sequence(1, 12))"))
    )
    monthly_stats = counts.groupBy("lga_name", "crash_month").agg(
        F.expr("sum(if(age = 0, crashes, 0)) AS actual_crashes"),
        F.expr("sum(if(age = 1, crashes, 0)) AS last_year_crashes"),
        F.expr("sum(volume) AS month_volume"),
    )
    volume = F.col("volume")
    # The drift is one penalised Newton step of a Poisson regression of the share on time.
    drift = F.col("recency") / (volume * pooled.age_variance + _DRIFT_PRECISION)
    council_share = volume / pooled.volume * F.exp(drift * pooled.mean_age)
    prior_count = (
        F.element_at(F.lit(pooled.season), F.col("crash_month")) * _SEASON_PRIOR_CRASHES
    )
    month_share = (F.col("month_volume") + prior_count) / (
        volume + _SEASON_PRIOR_CRASHES
    )
    return (
        council_stats.join(monthly_stats, ["lga_name", "crash_month"], "left")
        .fillna(0)
        .select(
            "lga_name",
            "crash_month",
            "actual_crashes",
            "last_year_crashes",
            (pooled.next_total * council_share * month_share).alias("forecast_crashes"),
        )
    )
