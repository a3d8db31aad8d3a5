"""tickpanel: leak-free analytics over daily market panels, built on Spark DataFrames.

Layers:
  sources    declared schemas, readers, cleaning jobs for the raw tables
  functions  column-expression helpers (safe division, softmax, text prep, dates)
  operators  reusable DataFrame -> DataFrame operators (windows, as-of, metrics, stats)
  plans      named jobs that read a table folder and return a result DataFrame
  streaming  Structured Streaming versions of the ingest and aggregate jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
