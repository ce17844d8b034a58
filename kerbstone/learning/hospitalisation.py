"""Estimate how a casualty's role, age, ejection and restraint use affect hospitalisation odds."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.session import create_local_df

# Indicator variables: 1 where the condition is true, otherwise 0.
TERMS = {
    "intercept": "true",
    "passenger": "casualty_type = 'Passenger'",
    "pedestrian": "casualty_type = 'Pedestrian'",
    "rider": "casualty_type = 'Rider'",
    "male": "sex = 'Male'",
    "under_18": "age < 18",
    "over_74": "age > 74",
    "thrown_out": "thrown_out",
    "no_belt": "lower(trim(seat_belt)) = 'not worn'",
    "no_helmet": "lower(trim(helmet)) = 'not worn'",
}
_MAX_NEWTON_STEPS = 200


def hospitalisation_odds(casualty: DataFrame) -> DataFrame:
    """Estimate odds ratios by logistic regression with a standard normal prior on each coefficient.

    The likelihood depends only on the counts per covariate pattern. A single Spark aggregation
    produces these (at most 512 rows), so the optimiser never rescans the data.
    """
    patterns = casualty.groupBy(
        *(
            F.expr(f"coalesce({condition}, false) AS {term}")
            for term, condition in TERMS.items()
        )
    ).agg(F.count("*"), F.count_if("hospitalised"))
    table = np.array(sorted(patterns.collect()), dtype=np.int64).reshape(
        -1, len(TERMS) + 2
    )
    design = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]
    odds_ratios = np.exp(_fit_ridge_logistic(design, trials, successes))
    return create_local_df(
        casualty.sparkSession,
        zip(TERMS, (trials @ design).tolist(), odds_ratios.tolist(), strict=True),
        "term string, casualties long, odds_ratio double",
    )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit by damped Newton's method, capping each step at 1 in log odds to prevent overshooting."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * probs - successes) + coefficients
        hessian = (design.T * trials * probs * (1 - probs)) @ design + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < 1e-12:
            break
    return coefficients
