"""Structured Streaming jobs: ingest of sightings deliveries and running
per-day visit totals.  Each job takes a streaming DataFrame, so any source
(files landing in a folder, a message bus) can feed it."""
