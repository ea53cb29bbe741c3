"""Batch jobs that write tables. Each takes its output paths as arguments and is safe to rerun."""
