"""tarmac: arrival-delay analytics on Spark.

Load raw airline on-time deliveries, profile and clean them, build
features, draw reproducible samples and splits, then fit, tune and compare
regression models -- every step a Spark DataFrame or Spark ML job.

Sub-packages:
    sources    readers for delivered on-time files and reference tables
    functions  column expressions (lenient integer parsing, route key, ...)
    operators  table-to-table jobs: cleaning, profiling, statistics,
               sampling, features, models, tuning
    plans      whole runs composed from operators (the delay study)
    streaming  Structured Streaming versions of the cleaning, profiling
               and scoring jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
