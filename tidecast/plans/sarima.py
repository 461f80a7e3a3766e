"""Seasonal ARIMA jobs: order search by AIC, fixed-origin holdout forecasts ranked
against seasonal naive, regression with ARIMA errors on the drivers, and the
largest fitted coefficients; for the chain series and for every store at once.

The holdout is each series' last 90 rows; models are fitted on the rows before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.metrics import error_metrics
from tidecast.operators import baselines as B
from tidecast.operators import sarima as M
from tidecast.operators import series as S
from tidecast.operators.features import DRIVERS, regressor_matrix
from tidecast.operators.plans_asof import planned_values
from tidecast.operators.sarima_orders import grid
from tidecast.operators.upsert import latest_per_key
from tidecast.plans.forecasts import PROMO_PLAN_VALUES, REGION_DRIVER_VALUES
from tidecast.sources import read_store_daily, read_table

HOLDOUT = 90
CHAIN_KEY = ("_series",)
STORE_KEY = ("StoreID",)


def _chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain series with a constant key, so it runs through the keyed jobs."""
    chain = S.chain_daily_rollup(read_store_daily(spark, data_dir))
    return chain.withColumn("_series", F.lit(0))


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store series with the regional marketing spend under the driver name."""
    rolled = S.store_daily_rollup(read_store_daily(spark, data_dir))
    return rolled.withColumnRenamed("MarketingSpendRegionDay", "MarketingSpend")


@dataclass
class SearchResult:
    fits: DataFrame
    best: DataFrame
    forecasts: DataFrame
    leaderboard: DataFrame


def search_and_forecast(series: DataFrame, keys: tuple[str, ...], value: str) -> SearchResult:
    """All 144 orders per series scored from a common start row, the best by AIC,
    its one-shot holdout forecast and the comparison with seasonal naive."""
    fits = M.fit_orders(series, keys, "Date", value, grid(), HOLDOUT)
    best = M.best_fit(fits, keys).checkpoint()
    fc = M.forecast_holdout(series, best, keys, "Date", value, HOLDOUT)
    board = M.compare_with_seasonal_naive(series, fc, keys, "Date", value, aic=best)
    return SearchResult(fits, best, fc, board)


def chain_sarima_report(spark: SparkSession, data_dir: str) -> SearchResult:
    return search_and_forecast(_chain(spark, data_dir), CHAIN_KEY, "ChainNetSales")


def chain_sarima_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of 144 seasonal ARIMA orders on chain sales before the holdout, its
    90-day forecast, ranked against seasonal naive."""
    return chain_sarima_report(spark, data_dir).leaderboard.drop("_series")


def store_sarima_fit(spark: SparkSession, data_dir: str, order=M.DEFAULT_ORDER) -> DataFrame:
    """One seasonal ARIMA of the given order (default (2,0,2)(1,1,1,7), no
    constant) fitted to each store's training rows: parameters, AIC and status."""
    stores = _stores(spark, data_dir)
    return M.fit_orders(stores, STORE_KEY, "Date", "StoreNetSales", [order], HOLDOUT).drop("candidate", "state")


def store_sarima_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the lowest-AIC fit of the 144-order grid."""
    fits = M.fit_orders(_stores(spark, data_dir), STORE_KEY, "Date", "StoreNetSales", grid(), HOLDOUT)
    return M.best_fit(fits, STORE_KEY).drop("state")


def store_sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's 90-row holdout forecast in one shot from its best order, ranked
    against seasonal naive."""
    return search_and_forecast(_stores(spark, data_dir), STORE_KEY, "StoreNetSales").leaderboard


def sarima_future(stores: DataFrame, days: int = 30) -> DataFrame:
    """``days`` forecasts past the last day of each store, from the lowest-AIC order on all its rows.
    A store that no order fits keeps its rows, without model and prediction."""
    best = M.best_fit(M.fit_orders(stores, STORE_KEY, "Date", "StoreNetSales", grid(), holdout=0), STORE_KEY)
    best = best.select("StoreID", "model", M.forecasts(best, days).alias("_next"))
    ends = stores.groupBy("StoreID").agg(F.max("Date").alias("_last"))
    none = F.array_repeat(F.lit(None).cast("double"), days)
    rows = ends.join(best, "StoreID", "left").select(
        "StoreID", "_last", "model", F.posexplode(F.coalesce("_next", none)).alias("_i", "Predicted_StoreNetSales")
    )
    step = (F.col("_i") + 1).cast("int")
    status = F.when(F.col("model").isNotNull(), "ok").otherwise("not_fitted").alias("status")
    return rows.select(
        "StoreID", step.alias("step"), F.date_add("_last", step).alias("Date"), "model", "Predicted_StoreNetSales", status
    )


def store_sarima_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's next 30 days from the seasonal ARIMA order that suits it best, with that order."""
    return sarima_future(_stores(spark, data_dir))


# ------------------------------------------------------------ with drivers

REGRESSORS = (*DRIVERS, "IsHoliday", *[f"DOW_{k}" for k in range(1, 7)])


def _design(daily: DataFrame, target: str, keys: tuple[str, ...]) -> DataFrame:
    """Target and the 14 regressors, NULLs as 0; weekday indicators the same for
    every series."""
    matrix = regressor_matrix(daily, target, keys)
    for c in REGRESSORS:
        if c not in matrix.columns:
            matrix = matrix.withColumn(c, F.lit(0.0))
    return matrix


@dataclass
class DriverResult:
    fits: DataFrame
    forecasts: DataFrame
    leaderboard: DataFrame
    coefficients: DataFrame


def chain_sarimax_report(spark: SparkSession, data_dir: str) -> DriverResult:
    """SARIMA(2,0,2)(1,1,1,7) with 14 regressors on chain sales; the holdout is
    forecast with the drivers as they happened (as in an ex-post evaluation)."""
    chain = _chain(spark, data_dir)
    design = _design(chain, "ChainNetSales", CHAIN_KEY)
    fits = M.fit_orders(design, CHAIN_KEY, "Date", "ChainNetSales", [M.DEFAULT_ORDER], HOLDOUT, REGRESSORS).checkpoint()
    fc = M.forecast_holdout(design, fits, CHAIN_KEY, "Date", "ChainNetSales", HOLDOUT, REGRESSORS)
    fc = fc.withColumn("model", F.concat("model", F.lit("+EXOG")))
    aic = fits.select(*CHAIN_KEY, F.concat("model", F.lit("+EXOG")).alias("model"), "aic")
    board = M.compare_with_seasonal_naive(design, fc, CHAIN_KEY, "Date", "ChainNetSales", aic=aic)
    return DriverResult(fits, fc, board, M.top_coefficients(fits, CHAIN_KEY, 15))


def chain_sarimax_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA with the drivers on chain sales: holdout forecast ranked
    against seasonal naive (coefficients in ``chain_sarimax_report``)."""
    return chain_sarimax_report(spark, data_dir).leaderboard.drop("_series")


def chain_sarimax_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 largest chain seasonal-ARIMA-with-drivers parameters by absolute size."""
    return chain_sarimax_report(spark, data_dir).coefficients.drop("_series")


def store_sarimax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA(2,0,2)(1,1,1,7) with the 14 regressors per store: coefficients, AIC
    and status. Regressors that vanish after differencing are reported NULL."""
    design = _design(_stores(spark, data_dir), "StoreNetSales", STORE_KEY)
    fits = M.fit_orders(design, STORE_KEY, "Date", "StoreNetSales", [M.DEFAULT_ORDER], HOLDOUT, REGRESSORS)
    return fits.drop("candidate", "state")


def sarimax_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 largest fitted parameters per store by absolute size, sign kept."""
    return M.top_coefficients(store_sarimax_fit(spark, data_dir), STORE_KEY, 15)


def planned_holdout_drivers(stores: DataFrame, store_master: DataFrame, drivers: DataFrame) -> DataFrame:
    """Store-day regressors for the holdout as they could be known at each store's
    forecast origin (its last training day): marketing and weather from the latest
    regional revision issued on or before the origin; discount, promotion and
    stock-out shares, and any driver without a revision, as the mean of the last
    seven training values; the holiday flag and weekday from the calendar."""
    w = S.SeriesSpec(STORE_KEY, "Date", "StoreNetSales")
    pos = F.row_number().over(w.window())
    n = F.count(F.lit(1)).over(w.whole())
    rows = stores.withColumn("_pos", pos).withColumn("_n", n)
    train_tail = rows.where((F.col("_pos") <= F.col("_n") - HOLDOUT) & (F.col("_pos") > F.col("_n") - HOLDOUT - 7))
    tail_means = train_tail.groupBy(*STORE_KEY).agg(
        F.max("Date").alias("_origin"), *[F.avg(c).alias(f"_m_{c}") for c in DRIVERS]
    )
    test = rows.where(F.col("_pos") > F.col("_n") - HOLDOUT).join(tail_means, list(STORE_KEY))
    test = S.attach_region(test, store_master)
    plan = drivers.select(
        "RegionID", F.col("TargetDate").alias("Date"), "IssuedAt", "MarketingSpendPlan", "TempC", "RainMM", "HumidityPct"
    )
    cands = test.select("StoreID", "RegionID", "Date", "_origin").join(plan, ["RegionID", "Date"])
    cands = cands.where(F.col("IssuedAt") < F.to_timestamp(F.date_add("_origin", 1)))
    latest = latest_per_key(
        cands.select("StoreID", "Date", "IssuedAt", "MarketingSpendPlan", "TempC", "RainMM", "HumidityPct"),
        ["StoreID", "Date"],
        ["IssuedAt"],
    )
    planned = test.drop(*[c for c in ("TempC", "RainMM", "HumidityPct")]).join(
        latest.select(
            "StoreID",
            "Date",
            F.col("MarketingSpendPlan").alias("_plan_mkt"),
            F.col("TempC").alias("_plan_TempC"),
            F.col("RainMM").alias("_plan_RainMM"),
            F.col("HumidityPct").alias("_plan_HumidityPct"),
        ),
        ["StoreID", "Date"],
        "left",
    )
    out = planned.select(
        "StoreID",
        "Date",
        F.col("_m_AvgDiscountPct").alias("AvgDiscountPct"),
        F.col("_m_PromoSKUShare").alias("PromoSKUShare"),
        F.col("_m_StockoutSKUShare").alias("StockoutSKUShare"),
        F.coalesce("_plan_mkt", "_m_MarketingSpend").alias("MarketingSpend"),
        F.coalesce("_plan_TempC", "_m_TempC").alias("TempC"),
        F.coalesce("_plan_RainMM", "_m_RainMM").alias("RainMM"),
        F.coalesce("_plan_HumidityPct", "_m_HumidityPct").alias("HumidityPct"),
        "IsHoliday",
        "DayOfWeek",
        "Month",
    )
    return out


def store_sarimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's holdout forecast from its regression-with-ARIMA-errors fit, fed
    with drivers as known at the forecast origin, ranked against seasonal naive."""
    stores = _stores(spark, data_dir)
    design = _design(stores, "StoreNetSales", STORE_KEY)
    fits = M.fit_orders(design, STORE_KEY, "Date", "StoreNetSales", [M.DEFAULT_ORDER], HOLDOUT, REGRESSORS).checkpoint()
    future = planned_holdout_drivers(stores, read_table(spark, data_dir, "store_master"), read_table(spark, data_dir, "region_drivers"))
    future_design = _design(future.withColumn("StoreNetSales", F.lit(0.0)), "StoreNetSales", STORE_KEY)
    fc = M.forecast_holdout(design, fits, STORE_KEY, "Date", "StoreNetSales", HOLDOUT, REGRESSORS, future_design)
    fc = fc.withColumn("model", F.concat("model", F.lit("+EXOG")))
    aic = fits.select(*STORE_KEY, F.concat("model", F.lit("+EXOG")).alias("model"), "aic")
    return M.compare_with_seasonal_naive(design, fc, STORE_KEY, "Date", "StoreNetSales", aic=aic)


REGION_KEY = ("RegionID",)
REGION = S.SeriesSpec(REGION_KEY, "Date", "RegionNetSales")


def planned_region_days(regions: DataFrame, drivers: DataFrame, promos: DataFrame) -> DataFrame:
    """The holdout days of each region with the drivers planned by its last training day, the origin.
    A driver without a plan is the mean of its last seven training days."""
    back = F.row_number().over(Window.partitionBy("RegionID").orderBy(F.col("Date").desc()))
    rows = regions.withColumn("_back", back)
    recent = rows.where(F.col("_back").between(HOLDOUT + 1, HOLDOUT + 7)).groupBy("RegionID")
    recent = recent.agg(F.max("Date").alias("origin"), *[F.avg(d).alias(f"_{d}") for d in DRIVERS])
    days = rows.where(F.col("_back") <= HOLDOUT).select("RegionID", "Date", "IsHoliday", "DayOfWeek").join(recent, "RegionID")
    days = planned_values(planned_values(days, drivers, REGION_DRIVER_VALUES), promos, PROMO_PLAN_VALUES)
    return days.select("RegionID", "Date", "IsHoliday", "DayOfWeek", *[F.coalesce(d, f"_{d}").alias(d) for d in DRIVERS])


def region_forecast_scores(regions: DataFrame, drivers: DataFrame, promos: DataFrame) -> DataFrame:
    """Errors of each region's holdout forecast, made with planned drivers, beside seasonal naive."""
    design = _design(regions, "RegionNetSales", REGION_KEY)
    fits = M.fit_orders(design, REGION_KEY, "Date", "RegionNetSales", [M.DEFAULT_ORDER], HOLDOUT, REGRESSORS).checkpoint()
    planned = planned_region_days(regions, drivers, promos).withColumn("RegionNetSales", F.lit(0.0))
    planned = _design(planned, "RegionNetSales", REGION_KEY)
    found = M.forecast_holdout(design, fits, REGION_KEY, "Date", "RegionNetSales", HOLDOUT, REGRESSORS, planned)
    rows = B.holdout_rows(B.baseline_forecasts(regions, REGION), REGION.with_value("y"), HOLDOUT).dropna()
    names = ("mae", "rmse", "mape")
    model = [c.alias(f"model_{n}") for c, n in zip(error_metrics("y", "yhat"), names)]
    naive = [c.alias(f"baseline_{n}") for c, n in zip(error_metrics("y", "seasonal_naive_7"), names)]
    scores = rows.join(found, ["RegionID", "Date"], "left").groupBy("RegionID")
    scores = scores.agg(F.count(F.lit(1)).cast("int").alias("n_test"), *model, *naive)
    status = F.when(F.col("model_mae").isNotNull(), "ok").otherwise("not_fitted").alias("status")
    return scores.select("RegionID", "n_test", *[f"{side}_{n}" for n in names for side in ("model", "baseline")], status)


def region_sarimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's holdout forecast by seasonal ARIMA with the drivers planned at its origin,
    scored against seasonal naive."""
    tables = [read_table(spark, data_dir, t) for t in ("store_master", "region_drivers", "region_promo_plans")]
    regions = S.region_daily_rollup(read_store_daily(spark, data_dir), tables[0])
    return region_forecast_scores(regions.withColumn("DayOfWeek", F.weekday("Date")), *tables[1:])
