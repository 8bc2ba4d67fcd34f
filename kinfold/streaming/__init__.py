"""Tables that Structured Streaming updates incrementally as archive files arrive.

Data can arrive months late and out of order, and none may be dropped, so watermarks cannot be used to evict state.
Per-survey aggregates are small and live in Spark's state store. Row-level state lives in Parquet tables,
to which each micro-batch adds one version numbered by its batch ID. A batch that is replayed after a
restart reads the tables as of the previous version and writes only the versions that are still missing.
"""
