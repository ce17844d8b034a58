"""Fit each model to the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.learning import forecast, hospitalisation, injury_risk, linkage, typology
from kerbstone.models.staging import read_staged
from kerbstone.schema import CASUALTY, CRASH, UNITS
from kerbstone.session import scratch_folder


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the injury probability of each crash after 2022, training on data through 2022."""
    crash = read_staged(spark, data_dir, CRASH)
    return injury_risk.backtest(crash, scratch_folder(spark, "injury-risk")).predictions


def hospitalisation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hospitalisation odds ratios for role, age, ejection and missing restraints."""
    return hospitalisation.hospitalisation_odds(read_staged(spark, data_dir, CASUALTY))


def monthly_crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each council's forecast and actual monthly crash counts for 2025."""
    return forecast.backtest(read_staged(spark, data_dir, CRASH)).predictions


def crash_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crash report to a category in the learnt crash typology."""
    staged = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS, CASUALTY))
    return typology.learn_typology(*staged).assignments


def match_renumbered_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports of crashes republished under a new id, clustered by crash."""
    crash, units = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS))
    return linkage.match_renumbered_crashes(crash, units).matches
