"""batchworks: batch and streaming analytics over text, retail, click, profile
and app-event tables, written as composable PySpark DataFrame functions.

Layout:
  functions/  column expressions (cleansing, strict time parsing, money, tokens)
  sources/    readers and writers (tables, text, CSV, JSON Lines, partitioned output)
  operators/  reusable multi-step operators (sessionization, latest-per-key,
              tag explosion, ranking, sketches, graph and clustering jobs)
  plans/      the reports and jobs themselves, one function per result table
  streaming/  Structured Streaming versions of the jobs with checkpoints
  jobs.py     (spark, tables_dir) -> DataFrame entry points for every job
"""

__version__ = "0.1.0"
