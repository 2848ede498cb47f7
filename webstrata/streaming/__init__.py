"""Structured Streaming jobs: continuous ingest of archive shards and
incrementally maintained views (daily counts, versions, change alerts,
fragment index, hourly session activity)."""
