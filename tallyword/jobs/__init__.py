"""Batch jobs that read input paths and persist outputs. All are safe to rerun if interrupted."""
