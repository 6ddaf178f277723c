"""Batch jobs: each reads its sources, applies the rules, validates the result and commits it."""
