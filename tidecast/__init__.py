"""tidecast: demand analysis and forecasting for many daily series at once, on Spark.

Every operator takes and returns Spark DataFrames. Series operators take ``keys``,
the columns that identify one series: ``keys=()`` works on the company-wide total,
``keys=("StoreID",)`` runs the same computation for every store in parallel.

Subpackages:

* ``sources``    -- typed readers for the store, SKU, master, driver and feed tables
* ``functions``  -- column expressions (calendar, missing values, error metrics)
* ``operators``  -- DataFrame-to-DataFrame building blocks (rollups, windows, models)
* ``plans``      -- named end-to-end jobs over a folder of tables
* ``streaming``  -- Structured Streaming jobs for late-arriving data
"""

__version__ = "0.1.0"
