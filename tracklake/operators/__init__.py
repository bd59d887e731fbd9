"""DataFrame operators: each takes and returns DataFrames and performs no I/O."""
