"""Batch jobs that read, transform and publish whole tables."""
