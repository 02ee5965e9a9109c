"""Batch jobs that load and maintain the serving store and the warehouse."""
