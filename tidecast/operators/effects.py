"""Linear effects of several inputs on a value, apart from a constant for each group of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def within_effects(rows: DataFrame, value: str, inputs: list[str], groups: list[str]) -> DataFrame:
    """Least-squares effects of ``inputs`` on ``value`` with a separate constant for each combination of
    ``groups``: ``(driver, effect, std_error, t_value, effect_per_std, rank, n_rows)``.

    Taking each column relative to its group's mean removes the constants. What is left are the sums of
    products of a few columns, which Spark adds up; a system of that size is solved here. Rows with a NULL
    are left out. Without a unique solution or degrees of freedom the statistics are NULL."""
    complete = rows.dropna(subset=[value, *inputs, *groups])
    group = Window.partitionBy(*groups)
    names = [*inputs, value]
    centred = complete.select(
        *[F.col(c).cast("double").alias(f"r{i}") for i, c in enumerate(inputs)],
        *[(F.col(c) - F.avg(c).over(group)).alias(f"c{i}") for i, c in enumerate(names)],
        # Counts a group once.
        (1 / F.count(F.lit(1)).over(group)).alias("share"),
    )
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = centred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("share").alias("groups"),
        F.array(*[F.stddev_samp(f"r{i}") for i in range(len(inputs))]).alias("spread"),
        F.array(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")) for i, j in pairs]).alias("products"),
    ).first()
    free = sums["n"] - round(sums["groups"] or 0) - len(inputs)
    found = [(name, None, None, None, None) for name in inputs]
    if free > 0:
        products = np.zeros((len(names), len(names)))
        for (i, j), total in zip(pairs, sums["products"]):
            products[i, j] = products[j, i] = total
        scale = np.sqrt(np.diag(products)[:-1])
        # An input that is constant within all groups has no effect to be seen.
        spread = np.array(sums["spread"], float)
        if (scale > 1e-9 * spread).all():
            x = products[:-1, :-1] / np.outer(scale, scale)
            if np.linalg.eigvalsh(x)[0] > 1e-10:
                inverse = np.linalg.inv(x)
                effects = inverse @ (products[:-1, -1] / scale) / scale
                left = max(products[-1, -1] - effects @ products[:-1, -1], 0.0) / free
                errors = np.sqrt(left * np.diag(inverse)) / scale
                t_values = [float(b / e) if e > 0 else None for b, e in zip(effects, errors)]
                per_std = effects * spread
                found = list(zip(inputs, effects.tolist(), errors.tolist(), t_values, per_std.tolist()))
    found.sort(key=lambda r: (-abs(r[4] or 0.0), r[0]))
    schema = "driver string, effect double, std_error double, t_value double, effect_per_std double, rank int, n_rows bigint"
    return rows.sparkSession.createDataFrame([(*r, i + 1, sums["n"]) for i, r in enumerate(found)], schema)
