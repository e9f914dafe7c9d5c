"""The retail and lending models, as pure functions from DataFrames to a DataFrame."""
