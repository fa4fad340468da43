"""Table-level transformations that take and return DataFrames."""
