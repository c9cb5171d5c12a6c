"""Batch jobs that maintain stored tables and can be rerun safely."""
