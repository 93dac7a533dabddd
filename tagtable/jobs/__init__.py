"""Batch jobs that read and validate files, commit table versions and report the results."""
