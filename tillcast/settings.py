"""Column names and business constants shared across the library."""

STORE_DAY_KEYS = ["store_id", "trade_date"]
FLAG_COLUMNS = ["is_open", "promo", "school_holiday"]
ROW_ID_COLUMNS = ["report_id", "horizon_id", "id"]

# Forecast horizon, also the length of the holdout period used to evaluate models.
HORIZON_WEEKS = 6
HORIZON_DAYS = 7 * HORIZON_WEEKS

# The year-over-year offset is 52 weeks so that days of the week align.
YEAR_DAYS = 364

# Lag offsets and rolling window sizes, measured in rows per store.
LAGS = (1, 2, 3, 7, 14, 21, 28)
EXTENDED_LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 21, 28)
ROLLING_WINDOWS = (7, 14, 28)

# Missing flags default to a regular trading day.
DEFAULT_FLAGS = {"is_open": 1, "promo": 0, "school_holiday": 0}

# MAPE thresholds in percent: a model is acceptable below ACCEPTABLE_MAPE and triggers an alert above ALERT_MAPE.
ACCEPTABLE_MAPE = 20.0
ALERT_MAPE = 15.0

SEED = 42
