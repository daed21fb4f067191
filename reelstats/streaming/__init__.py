"""Incremental jobs: merges of newly landed pages and streaming aggregates."""
