"""DataFrame-to-DataFrame operators over landing batches and the event store."""
