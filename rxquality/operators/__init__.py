"""The jobs: each operator is a function of DataFrames returning a DataFrame."""
