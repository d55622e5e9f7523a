"""Batch jobs and named queries over folders of tables."""
