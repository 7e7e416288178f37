"""Batch jobs that read input directories, write tables and log their progress."""
