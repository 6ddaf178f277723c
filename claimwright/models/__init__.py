"""Scoring and forecasting models trained on claims."""
