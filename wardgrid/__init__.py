"""wardgrid: episode-based clinical time series on Spark.

The library turns irregular intensive-care records (bedside charting, lab
results, infusions, ventilation episodes, cultures) into analysis-ready
hourly panels per ICU stay, then cleans, scales and imputes them, builds
prediction labels and feature vectors, trains baseline models and profiles
the data.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a large cluster.

Layout:
  functions/  column expressions (time buckets, parsing, unit conversion)
  operators/  DataFrame -> DataFrame building blocks with no clinical rules
  sources/    table access, stage cache, sinks and the schema contract
  plans/      the two source adapters, benchmark and profiling jobs
  streaming/  incremental versions of the hourly statistics and lab revisions
"""

__version__ = "0.1.0"
