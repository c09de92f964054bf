"""Forecasting, classification and clustering models trained on event data."""
