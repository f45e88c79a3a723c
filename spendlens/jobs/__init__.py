"""Batch jobs that maintain a namespace's tables. Each is safe to rerun after an interruption."""
