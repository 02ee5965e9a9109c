"""Structured Streaming jobs that ingest files from the landing folder.

Each job can be stopped and resumed from its checkpoint. Results are independent of restarts and of
how the files are grouped into micro-batches.
"""
