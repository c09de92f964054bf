"""Reports on events, areas and scores. Each report takes DataFrames and returns a DataFrame."""
