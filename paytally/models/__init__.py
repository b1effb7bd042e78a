"""Forecasting, classification and peer group models, each evaluated on held-out data."""
