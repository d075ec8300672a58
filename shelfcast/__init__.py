"""shelfcast: daily retail sales analytics and forecasting on Spark.

The package turns a sparse store x item x day sales fact into cleaned
working sets, exploratory profiles, calendar/lag features, baseline and
boosted-tree forecasts, per-series sequence models and batch answers to
forecast requests.  Every job is a Spark DataFrame plan; Python runs inside
tasks only where a per-group model has to be fitted.

Layout:
  sources/    readers with declared schemas, staged tables, sinks
  functions/  column expressions (calendar parts, cleaning, metrics)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named end-to-end jobs over a folder of tables
  streaming/  incremental versions of the ingest and aggregation jobs
"""

__version__ = "0.1.0"
