"""Sessions, shared storage and concurrent jobs."""
