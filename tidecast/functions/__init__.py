"""Column expressions shared by the operators."""

from tidecast.functions.calendar import day_name, future_steps, month_start, weekday0
from tidecast.functions.metrics import MAPE_EPSILON, error_metrics, mae, mape_pct, rmse

__all__ = [
    "MAPE_EPSILON",
    "day_name",
    "error_metrics",
    "future_steps",
    "mae",
    "mape_pct",
    "month_start",
    "rmse",
    "weekday0",
]
