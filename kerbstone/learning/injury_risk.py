"""Predict the probability of injury from the circumstances of a crash."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.learning.evaluation import Backtest
from kerbstone.operators.joins import lookup, salted_lookup
from kerbstone.operators.rows import drop_null_rows, union_all
from kerbstone.schema import PROPERTY_DAMAGE, SEVERITIES
from kerbstone.session import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "crash_type",
    "speed_limit",
    "day_or_night",
    "position_type",
    "road_surface",
    "moisture_condition",
    "weather_condition",
    "dui_involved",
    "drugs_involved",
)
_HASH_BUCKETS = 2**12
# Prior standard deviation of the coefficients, in log odds.
_PRIOR_STDDEV = 0.5
_MIN_PROBABILITY = 1e-9


def _hash_features(crashes: DataFrame) -> DataFrame:
    """Apply feature hashing, which needs no fitting pass and handles null and unseen values."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(crashes)


def fit(crash_counts: DataFrame, model_path: str, max_iterations: int = 500) -> None:
    """Fit and save a ridge logistic regression on crash counts grouped by features and outcome.

    Logs a warning if `max_iterations` is reached before convergence.
    """
    # Laplace smoothing: one null-feature example per class keeps the fit defined for any input.
    pseudo_counts = crash_counts.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS injured", "1L AS crashes"
    )
    train = union_all([crash_counts, pseudo_counts]).withColumn(
        "label", F.expr("double(injured)")
    )
    total_crashes = train.agg(F.sum("crashes")).first()[0]
    estimator = LogisticRegression(
        weightCol="crashes",
        regParam=1 / (total_crashes * _PRIOR_STDDEV**2),
        standardization=False,
        maxIter=max_iterations,
    )
    model = estimator.fit(_hash_features(train))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The injury model had not converged after %d iterations", max_iterations
        )
    model.save(model_path)


def score(crashes: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add each crash's predicted injury `probability`, clipped away from 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(_hash_features(crashes)).select(
        *crashes.columns, clipped.alias("probability")
    )


def backtest(
    crash: DataFrame, model_path: str, last_training_year: int = 2022
) -> Backtest:
    """Train on the earlier years, and score the later ones with the saved model.

    The metric is mean log loss. The baseline predicts the injury rate of each crash type.
    """
    severity = F.col("csef_severity")
    labelled = drop_null_rows(crash, "crash_year").where(severity.isin(*SEVERITIES))
    labelled = labelled.select(
        "report_id",
        "crash_year",
        *FEATURES,
        (severity != PROPERTY_DAMAGE).alias("injured"),
        (F.col("crash_year") > last_training_year).alias("held_out"),
    )
    # Crashes with the same features and label are fitted and scored as one weighted row.
    crash_counts = materialize(
        labelled.groupBy("held_out", "injured", *FEATURES).agg(row_count("crashes"))
    )
    train = crash_counts.where("NOT held_out")
    fit(train, model_path)
    model = LogisticRegressionModel.load(model_path)
    scored = materialize(score(crash_counts.where("held_out"), model))

    baseline_rates = train.groupBy("crash_type").agg(
        F.expr("(sum(if(injured, crashes, 0)) + 1) / (sum(crashes) + 2) AS type_rate")
    )
    holdout = lookup(scored, baseline_rates, ["crash_type"])
    losses = holdout.agg(
        _log_loss("probability"), _log_loss("coalesce(type_rate, 0.5D)")
    ).first()
    log.info("Held-out log loss: model %s, baseline %s", *losses)

    probabilities = scored.select("injured", *FEATURES, "probability")
    preds = salted_lookup(
        labelled.where("held_out"), probabilities, ["injured", *FEATURES]
    )
    return Backtest(
        preds.select("report_id", "crash_year", "injured", "probability"), *losses
    )


def _log_loss(probability_expr: str) -> Column:
    likelihood = f"if(injured, {probability_expr}, 1 - {probability_expr})"
    return F.expr(f"-sum(crashes * ln({likelihood})) / sum(crashes)")
