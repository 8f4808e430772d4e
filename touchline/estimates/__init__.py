"""Distinct counts, quantiles and frequent items, computed with sketches to avoid large shuffles."""
