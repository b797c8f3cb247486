"""Statistical models for prioritizing reconciliation review."""
