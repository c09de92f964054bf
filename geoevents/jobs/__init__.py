"""Batch jobs that write to caller-supplied paths and are safe to rerun."""
