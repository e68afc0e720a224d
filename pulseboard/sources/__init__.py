"""Readers and writers: landing batches, the event store and dimension tables."""
