"""Diagnostic jobs on the chain series and on every store's series: weekly
decomposition, unit-root tests, autocorrelation and partial autocorrelation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import diagnostics as D
from tidecast.operators import series as S
from tidecast.operators.series import SeriesSpec
from tidecast.plans.sqlparts import CLEAN_STORE_DAILY, STORE_SERIES
from tidecast.session import checkpoint_dir
from tidecast.sources import read_store_daily

CHAIN = SeriesSpec((), "Date", "ChainNetSales")
STORE = SeriesSpec(("StoreID",), "Date", "StoreNetSales")


def chain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.chain_daily_rollup(read_store_daily(spark, data_dir)).select("Date", "ChainNetSales")


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.store_daily_rollup(read_store_daily(spark, data_dir)).select("StoreID", "Date", "StoreNetSales")


def chain_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain daily sales split into a centred 7-row trend, a weekly pattern and a residual."""
    return D.decompose(chain_series(spark, data_dir), CHAIN, 7)


def store_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly decomposition of every store's series at once."""
    return D.decompose(store_series(spark, data_dir), STORE, 7)


def chain_stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF unit-root tests of chain sales and of their first difference."""
    return D.stationarity_report(chain_series(spark, data_dir), CHAIN)


def store_stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF tests on the level and first difference of every store's series."""
    return D.stationarity_report(store_series(spark, data_dir), STORE)


def chain_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of chain sales at lags 0..60 with a 95% Bartlett band."""
    return D.acf(chain_series(spark, data_dir), CHAIN, 60)


def store_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation to lag 60 of every store's series."""
    return D.acf(store_series(spark, data_dir), STORE, 60)


def chain_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of chain sales to lag 60, Yule-Walker, with a 95% band."""
    return D.pacf(chain_series(spark, data_dir), CHAIN, 60)


def store_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation to lag 60 of every store's series."""
    return D.pacf(store_series(spark, data_dir), STORE, 60)


@dataclass
class DiagnosticsReport:
    decomposition: DataFrame
    stationarity: DataFrame
    acf: DataFrame
    pacf: DataFrame


def chain_diagnostics_report(spark: SparkSession, data_dir: str) -> DiagnosticsReport:
    """All four diagnostics of the chain series. The fact table is read and rolled
    up once; the rolled-up series (one row per day) is checkpointed to the shared
    folder and all four diagnostics read it, instead of four scans of the fact."""
    checkpoint_dir(spark)
    series = chain_series(spark, data_dir).checkpoint(eager=True)
    return DiagnosticsReport(
        decomposition=D.decompose(series, CHAIN, 7),
        stationarity=D.stationarity_report(series, CHAIN),
        acf=D.acf(series, CHAIN, 60),
        pacf=D.pacf(series, CHAIN, 60),
    )


def chain_series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain diagnostics in one long table ``(diagnostic, item, value)``:
    decomposition summaries (seasonal amplitude per phase, residual spread), the
    unit-root statistics of level and difference, and ACF and PACF by lag."""
    rep = chain_diagnostics_report(spark, data_dir)
    seasonal = (
        rep.decomposition.where(F.col("seasonal").isNotNull())
        .groupBy("phase")
        .agg(F.first("seasonal").alias("value"))
        .select(F.lit("seasonal").alias("diagnostic"), F.format_string("phase_%d", "phase").alias("item"), "value")
    )
    resid = rep.decomposition.agg(F.stddev_samp("resid").alias("value")).select(
        F.lit("decomposition").alias("diagnostic"), F.lit("resid_std").alias("item"), "value"
    )
    adf = rep.stationarity.select(
        F.concat(F.lit("adf_"), "transform").alias("diagnostic"),
        F.explode(
            F.create_map(
                F.lit("adf_stat"), F.col("adf_stat"),
                F.lit("p_value"), F.col("p_value"),
                F.lit("used_lag"), F.col("used_lag").cast("double"),
                F.lit("n_obs"), F.col("n_obs").cast("double"),
                F.lit("crit_1pct"), F.col("crit_1pct"),
                F.lit("crit_5pct"), F.col("crit_5pct"),
                F.lit("crit_10pct"), F.col("crit_10pct"),
                F.lit("is_stationary"), F.col("is_stationary").cast("double"),
            )
        ).alias("item", "value"),
    )
    acf = rep.acf.select(F.lit("acf").alias("diagnostic"), F.format_string("lag_%d", "lag").alias("item"), F.col("acf").alias("value"))
    pacf = rep.pacf.select(F.lit("pacf").alias("diagnostic"), F.format_string("lag_%d", "lag").alias("item"), F.col("pacf").alias("value"))
    return seasonal.unionByName(resid).unionByName(adf).unionByName(acf).unionByName(pacf)


# ------------------------------------------------------------ reference SQL

_CHAIN = "chain AS (SELECT Date, coalesce(sum(StoreNetSales), 0)::DOUBLE AS y FROM clean GROUP BY Date)"


def _decomposition_sql(series: str, keys: str, value: str) -> str:
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys else ""
    by = keys.rstrip(", ")
    return f"""
b AS (
  SELECT {keys} Date, y,
         (row_number() OVER (w) - 1) % 7 AS phase,
         CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
              THEN avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
         count(*) OVER ({part}) AS n
  FROM {series} WINDOW w AS ({part} ORDER BY Date)),
m AS (SELECT {keys} phase, avg(y - trend) AS m FROM b GROUP BY {keys} phase),
c AS (SELECT {keys} avg(m) AS c FROM m {"GROUP BY " + by if by else ""})
SELECT {", ".join("b." + k.strip() for k in by.split(",")) + "," if by else ""} b.Date, b.y AS {value}, b.phase::INTEGER AS phase,
       CASE WHEN b.n >= 14 THEN b.trend END AS trend,
       CASE WHEN b.n >= 14 THEN m.m - c.c END AS seasonal,
       CASE WHEN b.n >= 14 THEN b.y - b.trend - (m.m - c.c) END AS resid
FROM b JOIN m ON b.phase = m.phase {" ".join(f"AND b.{k.strip()} = m.{k.strip()}" for k in by.split(",")) if by else ""}
JOIN c ON TRUE {" ".join(f"AND b.{k.strip()} = c.{k.strip()}" for k in by.split(",")) if by else ""}
"""


def _acf_sql(series: str, keys: str) -> str:
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys else ""
    by = keys.rstrip(", ")
    return f"""
z AS (SELECT {keys} Date, y - avg(y) OVER ({part}) AS z, count(*) OVER ({part}) AS n,
             row_number() OVER ({part} ORDER BY Date) AS pos FROM {series}),
lags AS (SELECT * FROM range(0, 61) t(lag)),
prod AS (
  SELECT {", ".join("a." + k.strip() for k in by.split(",")) + "," if by else ""} l.lag, any_value(a.n) AS n, sum(a.z * b.z) AS s
  FROM z a CROSS JOIN lags l
  JOIN z b ON b.pos = a.pos - l.lag {" ".join(f"AND b.{k.strip()} = a.{k.strip()}" for k in by.split(",")) if by else ""}
  WHERE l.lag <= a.n - 1
  GROUP BY {", ".join("a." + k.strip() for k in by.split(",")) + "," if by else ""} l.lag),
r AS (
  SELECT p.*, CASE WHEN s0.s > 0 THEN p.s / s0.s END AS acf
  FROM prod p JOIN prod s0 ON s0.lag = 0 {" ".join(f"AND s0.{k.strip()} = p.{k.strip()}" for k in by.split(",")) if by else ""}),
band AS (
  SELECT *, coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER ({part} ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sq
  FROM r)
SELECT {keys} lag::INTEGER AS lag, acf,
       acf - CASE WHEN lag = 0 THEN 0 ELSE 1.96 * sqrt((1 + 2 * sq) / n) END AS conf_low,
       acf + CASE WHEN lag = 0 THEN 0 ELSE 1.96 * sqrt((1 + 2 * sq) / n) END AS conf_high
FROM band
"""


CHAIN_DECOMPOSITION_SQL = f"WITH {CLEAN_STORE_DAILY}, {_CHAIN}, {_decomposition_sql('chain', '', 'ChainNetSales')}"

STORE_DECOMPOSITION_SQL = (
    f"WITH {CLEAN_STORE_DAILY}, {STORE_SERIES}, {_decomposition_sql('store_series', 'StoreID, ', 'StoreNetSales')}"
)

CHAIN_ACF_SQL = f"WITH {CLEAN_STORE_DAILY}, {_CHAIN}, {_acf_sql('chain', '')}"

STORE_ACF_SQL = f"WITH {CLEAN_STORE_DAILY}, {STORE_SERIES}, {_acf_sql('store_series', 'StoreID, ')}"
