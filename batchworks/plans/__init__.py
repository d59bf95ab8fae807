"""The jobs: each function takes input DataFrames and returns a result table."""
