"""Exact analyses of teams, editions, scorers and match progression."""
