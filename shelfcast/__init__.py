"""shelfcast: retail monthly sales-forecast analytics on Spark DataFrames.

The library loads shop and item catalogues, scores feature tables with a
forecasting model across a cluster, publishes each month's forecasts
repeatably, measures their accuracy, builds explorer and finance reports, and
tracks business feedback and problem products.

Layout:

* ``sources``   -- reading the raw tables (with file position), CSV and JDBC.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- runnable jobs ``job(spark, folder, ...)`` over a folder of
  tables, including the writing jobs and the table store they write to.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
