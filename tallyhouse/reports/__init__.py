"""Read-only reports: each takes DataFrames and returns a DataFrame."""
