"""Structured Streaming jobs: order archive and running sales changelogs,
profile decode and keyed upsert, and a watcher that runs several queries as
one job."""
