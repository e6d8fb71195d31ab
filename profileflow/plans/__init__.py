"""Batch jobs: the producer, loads into the keyed table, upserts and reports."""
