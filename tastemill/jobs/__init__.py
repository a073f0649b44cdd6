"""Batch jobs that ingest files or refresh stored tables and models."""
