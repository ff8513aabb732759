"""Table-level spatial operators that take DataFrames and return a DataFrame."""
