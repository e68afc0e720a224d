"""Multi-step jobs: batch ingest into the store and dashboard snapshots."""
