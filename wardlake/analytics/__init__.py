"""Clinical analyses. Each takes refined tables as DataFrames and returns a DataFrame."""
