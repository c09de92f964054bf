"""Readers that load files, portal API responses and GeoJSON layers into DataFrames."""
