"""Exact and approximate quantiles that scale with the data.

Exact quartiles need the values at given ranks. Buffering every value of a group
in one aggregation buffer (Spark's ``percentile``) does not survive a group that
holds a large share of the table, so ranks are computed by a distributed sort:

1. count the rows of each ``(key, value)``; copies collapse before the shuffle, so a value
   that fills half the table is one row from here on;
2. range-partition these rows on ``(key, value)`` and checkpoint them with their partition;
3. sum counts within each partition, and per key over all lower partitions, which gives
   every value the first and last rank it holds;
4. keep only the values at the needed ranks and interpolate.

The checkpoint in step 2 is what makes the ranks right: the range bounds come from
a random sample, so two evaluations of the shuffle may cut the rows differently, and
step 3 reads partition ids twice. Materialising them once gives both reads the same ids,
whether or not Spark reuses the exchange, and survives the loss of an executor.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: dict[str, float],
    keys: tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Per key: ``n`` (non-NULL values) and, for each ``name -> q`` in ``qs``, the
    quantile interpolated linearly at position ``q * (n - 1)`` of the sorted values
    (the definition of pandas, NumPy and SQL ``quantile_cont``). Keys without a
    value do not appear."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
    checkpoint_dir(df.sparkSession)
    ranged = (
        counted.repartitionByRange(num_partitions or _partitions(df), *keys, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    lower = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_p"))
    offsets = offsets.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_p").over(lower), F.lit(0)).alias("_off"),
        F.sum("_p").over(Window.partitionBy(*keys)).alias("_n"),
    )
    up_to = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("_upto", F.sum("_c").over(up_to)).join(offsets, ["_pid", *keys])
    ranked = ranked.withColumn("_last", F.col("_off") + F.col("_upto") - 1)

    def holds(rank: Column) -> Column:
        return (rank > F.col("_last") - F.col("_c")) & (rank <= F.col("_last"))

    positions = {name: F.lit(q) * (F.col("_n") - 1) for name, q in qs.items()}
    picked = ranked.where(reduce(or_, [holds(end(p)) for p in positions.values() for end in (F.floor, F.ceil)]))
    aggs = [F.first("_n").cast("bigint").alias("n")]
    for name, pos in positions.items():
        low, high = (F.max(F.when(holds(end(pos)), F.col("_v"))) for end in (F.floor, F.ceil))
        aggs.append((low + (high - low) * F.first(pos - F.floor(pos))).alias(name))
    return picked.groupBy(*keys).agg(*aggs)


def approx_quantiles(
    df: DataFrame, value: str, qs: dict[str, float], keys: tuple[str, ...] = (), accuracy: int = 10000
) -> DataFrame:
    """Per key: ``n`` and Greenwald-Khanna quantiles whose rank error is at most
    ``n / accuracy``; each is an observed value. Keys whose values are all NULL give
    ``n = 0`` and NULL quantiles. A fixed-size sketch per key, merged map-side."""
    pct = F.percentile_approx(value, list(qs.values()), accuracy)
    out = df.groupBy(*keys).agg(F.count(value).cast("bigint").alias("n"), pct.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])
