"""Batch jobs that update buckets or publish tables; each is safe to rerun after an interruption."""
