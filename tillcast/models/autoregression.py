"""A weekly seasonal autoregression per store, fitted and rolled forward entirely in SQL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tillcast.functions.windows import lag_by_days
from tillcast.settings import HORIZON_DAYS


def seasonal_autoregression_forecast(
    history: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the ``days`` after each store's own last date.

    The change from one week earlier follows z(t) = phi * z(t - 1), with phi by least squares and
    limited to [-1, 1]. A day's forecast is therefore the last sales on its weekday, or the store's
    mean where those are missing, plus the decayed last change once for each week on the way.
    """
    sales = col("sales").cast("double")
    change = col("change")
    previous = col("previous")
    age = datediff(
        F.max("trade_date").over(Window.partitionBy("store_id")), "trade_date"
    )
    slope = try_divide(
        F.sum(change * previous), F.sum(when(change.isNotNull(), previous * previous))
    )
    last_week = [
        coalesce(F.max(when(col("age") == back, sales)), avg(sales))
        for back in range(6, -1, -1)
    ]
    fitted = (
        history.withColumns({"change": sales - lag_by_days("sales", 7), "age": age})
        .withColumn("previous", lag_by_days("change", 1))
        .groupBy("store_id")
        .agg(
            F.max("trade_date").alias("last_date"),
            greatest(least(coalesce(slope, lit(0.0)), lit(1.0)), lit(-1.0)).alias(
                "phi"
            ),
            coalesce(F.max(when(col("age") == 0, change)), lit(0.0)).alias(
                "last_change"
            ),
            array(*last_week).alias("last_week"),
        )
    )
    ahead = col("days_ahead")
    slot = (ahead - 1) % 7
    decay = aggregate(
        sequence(slot + 1, ahead, lit(7)),
        lit(0.0),
        lambda total, h: total + F.pow("phi", h),
    )
    return fitted.withColumn("days_ahead", explode(sequence(lit(1), lit(days)))).select(
        "store_id",
        "days_ahead",
        date_add("last_date", ahead).alias("trade_date"),
        "phi",
        (col("last_week")[slot] + decay * col("last_change")).alias("predicted"),
    )
