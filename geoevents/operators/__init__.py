"""Reusable DataFrame transformations: cleaning, spatial joins, scoring and clustering."""
