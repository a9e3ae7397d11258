"""Forecast error metrics as aggregate expressions, computed for any number of groups in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillcast.functions.numeric import has_variation


def percent_error(actual: Column, predicted: Column) -> Column:
    """Compute the absolute percentage error per row, or null if the actual value is zero."""
    return try_divide(100 * F.abs(actual - predicted), F.abs(actual))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    error = actual - predicted
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(actual - predicted))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error over rows with nonzero actuals."""
    return avg(percent_error(actual, predicted))


def mape_unmasked(actual: Column, predicted: Column) -> Column:
    """Compute MAPE, returning infinity if any row has a zero actual and a nonzero prediction."""
    has_infinite_error = bool_or((actual == 0) & (predicted != 0))
    return when(has_infinite_error, float("inf")).otherwise(mape(actual, predicted))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Compute 100 minus MAPE, which is negative when MAPE exceeds 100."""
    return 100 - mape(actual, predicted)


def r2(actual: Column, predicted: Column) -> Column:
    """Compute R-squared: negative if worse than predicting the mean, null for constant actuals."""
    error = actual - predicted
    return when(
        has_variation(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )


METRICS = {
    "rmse": rmse,
    "mae": mae,
    "mape": mape,
    "accuracy": accuracy,
    "mape_unmasked": mape_unmasked,
    "r2": r2,
}


def error_metrics(
    *names: str, actual: str = "sales", predicted: str = "predicted"
) -> list[Column]:
    """Return ``agg`` expressions for the row count ``n`` followed by the named metrics."""
    metric_exprs = [
        METRICS[name](col(actual), col(predicted)).alias(name) for name in names
    ]
    return [count("*").alias("n"), *metric_exprs]
