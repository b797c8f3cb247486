"""Utilities for distributing work evenly across the cluster, even with skewed keys."""
