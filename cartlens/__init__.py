"""cartlens: Spark-native profiling, cleaning, feature and recommendation jobs
for shop behaviour data (action logs, shopper profiles, ad requests, card
exports and rating sheets).

Layout:
  functions/  column expressions (calendar fields, URL flags, token overlap)
  operators/  DataFrame -> DataFrame building blocks (profiling, cleaning,
              quantiles and outliers, windows, user functions, recommendation)
  sources/    readers and parsers that turn raw inputs into typed tables
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
