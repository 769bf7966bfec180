"""Batch jobs that publish reports or maintain stored tables."""
