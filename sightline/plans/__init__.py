"""The jobs: each function takes DataFrames (and parameters) and returns the result DataFrame."""
