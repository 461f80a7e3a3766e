"""Shared fragments of the reference SQL that states what the jobs return.

The SQL runs in DuckDB over the same Parquet tables, registered as views under
their table names, and serves as an independent check of the Spark jobs.
"""

from tidecast.sources.tables import STORE_DRIVERS

_DOUBLES = ("StoreNetSales", *STORE_DRIVERS)

# store_daily with NaN read as NULL, as the Spark reader does.
CLEAN_STORE_DAILY = (
    "clean AS (SELECT Date, StoreID, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES[:1])
    + ", StoreUnits, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES[1:])
    + ", IsHoliday, DayOfWeek, Month FROM store_daily)"
)

# store_sku_daily with NaN read as NULL, exact repeated rows once.
DISTINCT_SKU_ROWS = (
    "sku AS (SELECT DISTINCT Date, StoreID, SKUID, UnitsSold, "
    "CASE WHEN isnan(NetSales) THEN NULL ELSE NetSales END AS NetSales, "
    "CASE WHEN isnan(DiscountPct) THEN NULL ELSE DiscountPct END AS DiscountPct, OnPromo, StockedOut "
    "FROM store_sku_daily)"
)

# Store series: one row per (StoreID, Date).
STORE_SERIES = (
    "store_series AS (SELECT StoreID, Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS y "
    "FROM clean GROUP BY StoreID, Date)"
)


def baseline_scores(series: str, keys: str) -> str:
    """Leaderboard SQL over a CTE ``series(keys..., Date, y)``; ``keys`` is a
    comma-terminated key list such as ``'StoreID, '``."""
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys.strip() else ""
    return f"""
fc AS (
  SELECT {keys} Date, y,
    lag(y, 1) OVER (w) AS naive,
    lag(y, 7) OVER (w) AS seasonal_naive_7,
    CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
    row_number() OVER (w) AS pos,
    count(*) OVER ({part}) AS n
  FROM {series}
  WINDOW w AS ({part} ORDER BY Date)
),
test AS (
  SELECT * FROM fc
  WHERE pos > n - 90 AND naive IS NOT NULL AND seasonal_naive_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
),
long AS (
  SELECT {keys} 'naive' AS model, y, naive AS yhat FROM test
  UNION ALL SELECT {keys} 'seasonal_naive_7', y, seasonal_naive_7 FROM test
  UNION ALL SELECT {keys} 'rolling_mean_7', y, rolling_mean_7 FROM test
),
scores AS (
  SELECT {keys} model, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
         100 * avg(abs(y - yhat) / abs(y + 1e-9)) AS mape_pct, count(*)::INTEGER AS n_test
  FROM long GROUP BY {keys} model
)"""
