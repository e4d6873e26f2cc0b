"""Engagement analytics for a social network's feed, built on Spark DataFrames.

The package flattens nested user records into keyed staging tables, merges new
batches into them, builds engagement marts and dashboard reports, and checks
data quality. Every step is a function from DataFrames to a DataFrame, so
Catalyst plans each job as a whole.

Modules:

- ``functions``: column expressions (text parsing, scores, rounding, clocks).
- ``sources``: schemas, feed readers, JDBC export and the versioned warehouse.
- ``operators``: flattening, merges, marts, reports, checks and validations.
- ``plans``: whole jobs (load a batch, build marts, daily refresh) and
  per-query entry points over a folder of tables.
- ``streaming``: file-by-file ingest and live activity over Structured Streaming.
"""

__version__ = "0.1.0"
