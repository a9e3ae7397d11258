"""Individual models trained on sales history, with predictions for the holdout or forecast horizon."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from tillcast.models import (
    arima,
    autoregression,
    designs,
    families,
    linear,
    multistep,
    neural,
    seasonal,
    trees,
)
from tillcast.operators.averages import StoreAverages
from tillcast.operators.partitioning import materialize_by_store
from tillcast.operators.patterns import daily_totals
from tillcast.operators.periods import (
    append_horizon,
    with_holdout_split,
    split_train_valid,
)
from tillcast.operators.stores import with_holidays
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import FLAG_COLUMNS, HORIZON_DAYS, STORE_DAY_KEYS

PREDICTION_COLUMNS = [*STORE_DAY_KEYS, "sales", "predicted"]


def _build_lag_design(spark: SparkSession, data_dir: str) -> designs.LagDesign:
    tables = InputTables(spark, data_dir)
    return designs.LagDesign.build(
        tables.history(*FLAG_COLUMNS), tables.profiles, tables.last_date
    )


def _predict_with_early_stopping(
    design: designs.Design, params: trees.Boosting
) -> DataFrame:
    if design.validation.isEmpty():
        return design.validation.withColumn("predicted", lit(0.0)).select(
            *PREDICTION_COLUMNS, lit(1).alias("best_round")
        )
    model = design.fit(params)
    return model.predict(design.validation).select(
        *PREDICTION_COLUMNS, lit(model.trees).alias("best_round")
    )


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout using depth-limited boosted trees with early stopping on holdout error."""
    return _predict_with_early_stopping(
        _build_lag_design(spark, data_dir), trees.EARLY_STOPPING
    )


def boosted_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout using small boosted trees with a minimum leaf size and early stopping on holdout error."""
    return _predict_with_early_stopping(
        _build_lag_design(spark, data_dir), trees.LEAF_LIMITED
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error per boosting round to diagnose overfitting and underfitting."""
    design = _build_lag_design(spark, data_dir)
    return trees.learning_curve(
        design.fit(trees.STANDARD),
        design.training,
        design.validation,
        trees.STANDARD.trees,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance for the early-stopped boosted model."""
    design = _build_lag_design(spark, data_dir)
    return trees.feature_importance(design.fit(trees.EARLY_STOPPING), design.training)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout using a random forest trained on the lag features."""
    design = _build_lag_design(spark, data_dir)
    return (
        design.fit(trees.Forest()).predict(design.validation).select(PREDICTION_COLUMNS)
    )


def lag_gap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three feature sets on the holdout: actual lags, zero-filled lags and store averages."""
    tables = InputTables(spark, data_dir)
    return designs.lag_gap_backtest(
        materialize_by_store(tables.history(*FLAG_COLUMNS)),
        tables.profiles,
        tables.last_date,
    )


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both boosted models and the neural, linear and seasonal models on the same holdout rows."""
    tables = InputTables(spark, data_dir)
    history_df = materialize_by_store(tables.history(*FLAG_COLUMNS))
    design = designs.HorizonSafeDesign.build(
        history_df, tables.profiles, tables.last_date
    )
    models = families.fit_all(design, families.FAMILIES)
    metrics_df = families.compare(
        families.predictions_by_model(models, design.validation), models
    )
    return metrics_df.select(
        "model_name", "n", "rmse", "mae", "mape", "r2", "model_rank"
    )


def _with_training_averages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets, both joined to store averages from the training period."""
    tables = InputTables(spark, data_dir)
    train_df, validation_df = split_train_valid(
        materialize_by_store(tables.history(*FLAG_COLUMNS)), tables.last_date
    )
    averages = StoreAverages.fit(train_df)
    return averages.attach(train_df), averages.attach(validation_df)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout using least squares regression on flags, month and store averages."""
    train_df, validation_df = _with_training_averages(spark, data_dir)
    return (
        linear.LinearBaseline.fit(train_df)
        .predict(validation_df)
        .select(PREDICTION_COLUMNS)
    )


def neural_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout using a small neural network on flags, calendar features and store averages."""
    train_df, validation_df = _with_training_averages(spark, data_dir)
    return (
        neural.Network.fit(train_df).predict(validation_df).select(PREDICTION_COLUMNS)
    )


def seasonal_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily totals with a seasonal model's fitted values, holdout predictions and 80% intervals."""
    tables = InputTables(spark, data_dir)
    return seasonal.seasonal_total_forecast(
        with_holdout_split(daily_totals(tables.history()), tables.last_date)
    )


def seasonal_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout and horizon using one multiplicative seasonal model per store."""
    tables = InputTables(spark, data_dir)
    train_df, validation_df = split_train_valid(
        with_holdout_split(tables.history(), tables.last_date), tables.last_date
    )
    scoring_df = append_horizon(validation_df, tables.horizon)
    return (
        seasonal.SeasonalModel.fit(train_df)
        .predict(scoring_df)
        .select("split", *PREDICTION_COLUMNS)
    )


def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's daily sales into trend, weekly and yearly components."""
    history_df = InputTables(spark, data_dir).history()
    return seasonal.SeasonalModel.fit(history_df).components(history_df)


def seasonal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks ahead using per-store seasonal models, with 80% prediction intervals."""
    return seasonal.seasonal_intervals(
        materialize_by_store(InputTables(spark, data_dir).history())
    )


def seasonal_holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict historical sales using per-store seasonal models with monthly, holiday and promotion effects."""
    tables = InputTables(spark, data_dir)
    df = with_holdout_split(
        with_holidays(tables.history("promo"), tables.profiles, tables.holidays),
        tables.last_date,
    )
    model_spec = seasonal.Structure(
        cycles=(seasonal.MONTHLY, seasonal.YEARLY), effects=("is_holiday", "promo")
    )
    model = seasonal.SeasonalModel.fit(
        split_train_valid(df, tables.last_date)[0], model_spec
    )
    return model.predict(df).select(
        *STORE_DAY_KEYS, "split", "is_holiday", "sales", "predicted"
    )


def seasonal_autoregression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks ahead per store using autoregression with weekly seasonality."""
    return autoregression.seasonal_autoregression_forecast(
        InputTables(spark, data_dir).history()
    )


SEASONAL_AUTOREGRESSION_SQL = f"""{COMMON_CTES_SQL}, changes AS (
    SELECT a.store_id, a.trade_date, (a.sales - b.sales)::DOUBLE AS z
    FROM history a JOIN history b ON a.store_id = b.store_id AND a.trade_date = b.trade_date + 7
), slopes AS (
    SELECT a.store_id, sum(a.z * b.z) / nullif(sum(b.z * b.z), 0) AS slope
    FROM changes a JOIN changes b ON a.store_id = b.store_id AND a.trade_date = b.trade_date + 1 GROUP BY ALL
), steps AS (
    SELECT store_id, max(trade_date) AS last_date, avg(sales) AS mean, unnest(range(1, 43))::INT AS h,
           greatest(-1, least(1, coalesce(max(slope), 0))) AS phi
    FROM history LEFT JOIN slopes USING (store_id) GROUP BY store_id
)
SELECT s.store_id, h AS days_ahead, last_date + h AS trade_date, phi,
       coalesce(base.sales, mean) + sum(phi ^ h * coalesce(z, 0)) OVER (PARTITION BY s.store_id, h % 7 ORDER BY h)
           AS predicted
FROM steps s
LEFT JOIN changes c ON c.store_id = s.store_id AND c.trade_date = last_date
LEFT JOIN history base ON base.store_id = s.store_id AND base.trade_date = last_date + (h - 1) % 7 - 6
"""


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks ahead per store using seasonal auto-ARIMA, with 80% prediction intervals."""
    return arima.auto_arima_forecast(InputTables(spark, data_dir).history())


def _load_history_and_origin(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dt.date | None]:
    """Return the materialized history with flag columns, and the forecast origin six weeks before its last date."""
    history_df = materialize_by_store(
        InputTables(spark, data_dir).history(*FLAG_COLUMNS)
    )
    return (
        history_df,
        history_df.agg(date_sub(F.max("trade_date"), HORIZON_DAYS)).first()[0],
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last six weeks recursively, using one model's own predictions as its lag inputs."""
    return multistep.recursive_forecast(
        *_load_history_and_origin(spark, data_dir)
    ).drop(*FLAG_COLUMNS)


def direct_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last six weeks using a separate lag model for each forecast week."""
    return multistep.direct_weekly_forecast(
        *_load_history_and_origin(spark, data_dir)
    ).drop(*FLAG_COLUMNS)


def multi_output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each store's last six weekly totals using a single multi-output model."""
    return multistep.multi_output_forecast(*_load_history_and_origin(spark, data_dir))


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recursive, direct and multi-output forecasting on the same store-weeks."""
    return multistep.strategy_comparison(*_load_history_and_origin(spark, data_dir))
