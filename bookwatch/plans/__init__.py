"""Market data transformations. Each takes and returns DataFrames without publishing any output."""
