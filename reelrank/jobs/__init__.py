"""Batch jobs that read input paths, run operators, and write or report the results."""
