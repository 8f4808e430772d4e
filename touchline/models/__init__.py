"""Warehouse models: staging views, marts and the reports built on them."""
