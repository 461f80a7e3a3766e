"""Future inputs as they were planned when a forecast was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.sources.tables import nan_to_null


def planned_values(days: DataFrame, plans: DataFrame, values: dict[str, str]) -> DataFrame:
    """``days`` with the planned values of their region and date: for each ``name -> column`` of
    ``values``, the latest revision of ``plans`` issued by the end of the row's ``origin`` day.

    ``days`` holds ``RegionID``, ``Date`` and ``origin``. The latest revision decides even where a
    value is missing in it; such values, NaN included, are NULL, and so are those of days without
    a revision. Series of one region with the same origin share one look-up."""
    wanted = days.select("RegionID", "Date", "origin").distinct()
    issued = plans.select(
        "RegionID", F.col("TargetDate").alias("Date"), "IssuedAt", *[nan_to_null(c).alias(name) for name, c in values.items()]
    )
    known = wanted.join(issued, ["RegionID", "Date"]).where(F.col("IssuedAt") < F.date_add("origin", 1).cast("timestamp"))
    latest = known.groupBy("RegionID", "Date", "origin").agg(F.max_by(F.struct(*values), "IssuedAt").alias("_plan"))
    found = days.join(latest, ["RegionID", "Date", "origin"], "left")
    return found.select(*days.columns, *[F.col(f"_plan.{name}").alias(name) for name in values])
