"""DataFrame operators: each takes and returns DataFrames, with rules and columns as arguments."""
