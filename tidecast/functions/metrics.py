"""Forecast error aggregates, evaluated in the JVM.

``mape_pct`` adds a small epsilon to the signed actual, so a zero actual gives a
very large value rather than a division by zero; sparse series are better judged
by MAE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_EPSILON = 1e-9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_error(y: Column | str, yhat: Column | str) -> Column:
    return F.abs(_col(y) - _col(yhat))


def mae(y: Column | str, yhat: Column | str) -> Column:
    """Mean absolute error."""
    return F.avg(abs_error(y, yhat))


def rmse(y: Column | str, yhat: Column | str) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(F.pow(_col(y) - _col(yhat), 2)))


def mape_pct(y: Column | str, yhat: Column | str, eps: float = MAPE_EPSILON) -> Column:
    """Mean absolute percentage error, in percent."""
    return 100.0 * F.avg(F.try_divide(abs_error(y, yhat), F.abs(_col(y) + F.lit(eps))))


def error_metrics(y: Column | str, yhat: Column | str, prefix: str = "") -> list[Column]:
    """``mae``, ``rmse`` and ``mape_pct`` as aggregate columns."""
    return [
        mae(y, yhat).alias(f"{prefix}mae"),
        rmse(y, yhat).alias(f"{prefix}rmse"),
        mape_pct(y, yhat).alias(f"{prefix}mape_pct"),
    ]
