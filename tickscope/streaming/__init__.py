"""Structured Streaming jobs: ingest, landing, replay, scoring and monitoring.

Every job keeps its progress in a checkpoint, so stopping it at any point and
starting it again on the same checkpoint neither loses nor repeats records.
Sources are either Kafka or a folder replay of captured records; sinks are
file sinks (exactly once through their commit log) or ``foreachBatch``
writers that are idempotent per batch id.
"""
