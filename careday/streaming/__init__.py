"""Incremental and streaming variants of the daily features."""
