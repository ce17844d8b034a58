"""Result type for model backtests."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Backtest(NamedTuple):
    """Predictions on held-out data, with the errors of the model and a naive baseline.

    The errors are None if the holdout set is empty.
    """

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None
