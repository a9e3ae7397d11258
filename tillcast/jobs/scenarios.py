"""Estimate promotion uplift for each store-day in the forecast horizon."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from tillcast.jobs.common import ForecastInputs, Locations, Output
from tillcast.models.linear import UpliftModel
from tillcast.operators.features import select_features
from tillcast.operators.stores import with_store_measures
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.inputs import require_columns


def run_promotion_scenarios(
    spark: SparkSession, paths: Locations, folder: str
) -> Output:
    """Fit one proportional uplift model on all history and score each horizon row with and without a promotion."""
    inputs = ForecastInputs.load(spark, paths)
    output = Output(folder)
    history = require_columns(inputs.history, ["promo"], "the history or the horizon")
    train_df = with_store_measures(history, inputs.profiles)
    model = UpliftModel.fit(train_df, select_features(train_df))

    horizon = model.averages.attach(
        with_store_measures(inputs.horizon, inputs.profiles)
    )
    horizon = horizon.withColumns(
        {"with_promo": model.demand(promo=1), "without_promo": model.demand(promo=0)}
    )
    promo_sales = col("with_promo")
    baseline_sales = col("without_promo")
    uplift = promo_sales - baseline_sales
    planned_sales = when(col("promo") == 1, promo_sales).otherwise(baseline_sales)
    scenario_cols = [
        promo_sales,
        baseline_sales,
        uplift.alias("extra_sales"),
        planned_sales.alias("as_planned"),
    ]
    output.table(
        "scenarios", horizon.select("horizon_id", *STORE_DAY_KEYS, *scenario_cols)
    )
    return output
