"""Batch jobs: each reads its inputs, runs operators and commits the results to a store."""
