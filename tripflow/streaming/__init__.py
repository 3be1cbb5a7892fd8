"""Structured Streaming jobs: file ingest as files arrive, and running counts."""
