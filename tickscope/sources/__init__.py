"""Readers and writers at the edges: tables, the raw zone, stages and sinks."""
