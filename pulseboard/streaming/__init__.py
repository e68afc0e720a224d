"""Structured Streaming jobs: live ingest, feeds, counters and incremental panels.

Every stream reads Parquet folders with a fixed schema, keeps its progress and
state in a checkpoint folder and can be stopped and restarted from it.
"""
