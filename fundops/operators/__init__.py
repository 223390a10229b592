"""Domain operators: DataFrames in, DataFrame out, no I/O and no collect()."""
