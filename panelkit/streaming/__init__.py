"""Structured Streaming jobs that keep the export and national totals current as files arrive."""
