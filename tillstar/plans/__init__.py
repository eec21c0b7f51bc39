"""Batch jobs that read a source and publish tables to a destination."""
