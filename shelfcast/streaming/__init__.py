"""Structured Streaming jobs: raw ingest, daily sales, quality counts, promotion.

Every stream declares its input schema, keeps its progress in a checkpoint
folder and writes its results idempotently, so a job that is stopped (or
loses executors) and restarted with the same checkpoint neither loses nor
double-counts input. Nothing is dropped for lateness: late lines update the
day they belong to.
"""
