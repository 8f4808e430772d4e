"""Batch jobs that load the warehouse and publish from it."""
