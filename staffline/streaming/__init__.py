"""Structured Streaming jobs that keep check-derived tables current as
checks land, late and restated rows included."""
